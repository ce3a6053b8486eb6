-- Largest number in use per prefix (undated) or per prefix and day (dated).
WITH codes AS (
    SELECT 'NUR' AS prefix, nursery_code AS code, false AS dated FROM nurseries
    UNION ALL SELECT 'MKT', ad_code, false FROM market_ads
    UNION ALL SELECT 'INV', inventory_code, false FROM nursery_inventory
    UNION ALL SELECT 'SUB', subscription_code, false FROM user_subscriptions
    UNION ALL SELECT 'QUO', quotation_code, true FROM quotations
    UNION ALL SELECT 'ORD', order_code, true FROM nursery_orders
    UNION ALL SELECT 'PAY', payment_code, true FROM payments
), parsed AS (
    SELECT prefix,
           CASE WHEN dated THEN try_strptime(regexp_extract(code, '^' || prefix || '-([0-9]{8})-([0-9]+)$', 1), '%Y%m%d')::DATE END AS day,
           TRY_CAST(CASE WHEN dated THEN regexp_extract(code, '^' || prefix || '-([0-9]{8})-([0-9]+)$', 2)
                         ELSE regexp_extract(code, '^' || prefix || '-([0-9]+)$', 1) END AS DECIMAL(38,0)) AS n,
           dated
    FROM codes
    WHERE (dated AND regexp_matches(code, '^' || prefix || '-([0-9]{8})-([0-9]+)$'))
       OR (NOT dated AND regexp_matches(code, '^' || prefix || '-([0-9]+)$'))
), found AS (
    SELECT prefix, day, CAST(max(n) AS BIGINT) AS counter FROM parsed
    WHERE n IS NOT NULL AND (NOT dated OR day IS NOT NULL)
    GROUP BY prefix, day
)
SELECT * FROM found
UNION ALL
SELECT p.prefix, NULL, 0 FROM (VALUES ('NUR'), ('MKT'), ('INV'), ('SUB'), ('QUO'), ('ORD'), ('PAY')) p(prefix)
WHERE p.prefix NOT IN (SELECT prefix FROM found)
