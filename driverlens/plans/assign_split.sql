-- Train/test label from a hash of the date.
SELECT year, month, region, date,
       CASE WHEN CAST(('0x' || substr(md5('42|' || strftime(date, '%Y-%m-%d')), 1, 8)) AS BIGINT) % 100 < 30
            THEN 'test' ELSE 'train' END AS split
FROM engineer_features
