-- Published ads expire 30 days after publication (strictly before 2026-01-01).
SELECT ad_id, status,
       CASE WHEN status = 'PUBLISHED' AND published_at + INTERVAL 30 DAY < TIMESTAMP '2026-01-01 00:00:00'
            THEN 'EXPIRED' ELSE status END AS effective_status
FROM market_ads
