-- Flights capped at the end of 2024, with the purchases made during them.
WITH bought AS (SELECT DISTINCT * FROM purchases),
flights AS (
    SELECT campaign_id, start_date, (end_date - start_date)::INTEGER AS booked_days,
           if(booked_days IS NULL, NULL, least(end_date, DATE '2024-12-31')) AS flight_end,
           if(flight_end >= start_date, flight_end - start_date + 1, 0)::INTEGER AS flight_days
    FROM campaigns
),
counted AS (
    SELECT f.*, count(transaction_id) AS purchases_in_flight,
           count(*) FILTER (ad_exposed AND p.campaign_id = f.campaign_id) AS exposed_in_flight
    FROM flights f LEFT JOIN bought p ON transaction_date::DATE BETWEEN start_date AND flight_end
    GROUP BY ALL
)
SELECT *, exposed_in_flight / nullif(purchases_in_flight, 0) AS exposed_share FROM counted
