-- The exposed purchases.
SELECT DISTINCT * FROM purchases WHERE ad_exposed
