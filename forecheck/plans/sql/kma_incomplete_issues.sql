-- Issues with fewer than sixty distinct (target, known category) items.
SELECT timezone('UTC', baseTimestamp) AS baseTimestamp, nx, ny,
       count(DISTINCT fcstTimestamp) AS n_targets,
       count(DISTINCT CASE WHEN category IN ('T1H', 'RN1', 'SKY', 'UUU', 'VVV', 'REH', 'PTY', 'LGT', 'VEC', 'WSD')
                           THEN CAST(epoch_us(fcstTimestamp) AS VARCHAR) || '|' || category END) AS n_items,
       60 - count(DISTINCT CASE WHEN category IN ('T1H', 'RN1', 'SKY', 'UUU', 'VVV', 'REH', 'PTY', 'LGT', 'VEC', 'WSD')
                                THEN CAST(epoch_us(fcstTimestamp) AS VARCHAR) || '|' || category END) AS missing
FROM kma_fc_long
GROUP BY baseTimestamp, nx, ny
HAVING n_items < 60
