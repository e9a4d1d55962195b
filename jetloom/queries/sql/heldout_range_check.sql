SELECT split, feature, count(*) FILTER (filled) AS checked,
    count(*) FILTER (filled AND value < low) AS below,
    count(*) FILTER (filled AND value > high) AS above,
    max(abs(value) / (scale + 1e-8)) FILTER (filled) AS max_abs_normalised
FROM padded_values JOIN fitted USING (feature)
WHERE k = 32 AND slot < 32 AND split <> 'train'
GROUP BY ALL
