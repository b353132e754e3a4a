-- Each campaign's ads shown, reach, frequency and spend.
WITH shown AS (SELECT DISTINCT * FROM ad_impressions WHERE NOT held_out),
viewers AS (
    SELECT campaign_id, count(*) AS reach, avg(seen) AS avg_frequency, max(seen) AS max_frequency
    FROM (
        SELECT campaign_id, customer_id, count(*) AS seen FROM shown
        WHERE customer_id IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
),
delivered AS (
    SELECT campaign_id, cpm, budget_usd, count(impression_id) AS impressions,
           count(*) FILTER (impression_time::DATE < start_date OR impression_time::DATE > end_date)
               AS off_flight
    FROM campaigns LEFT JOIN shown USING (campaign_id)
    GROUP BY ALL
)
SELECT campaign_id, impressions, off_flight, coalesce(reach, 0) AS reach, avg_frequency,
       max_frequency, impressions * cpm::DOUBLE / 1000 AS spend,
       100 * spend / nullif(budget_usd, 0) AS budget_used_pct
FROM delivered LEFT JOIN viewers USING (campaign_id)
