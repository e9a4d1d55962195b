SELECT feature, f::INT AS feature_idx, if(positive, 'positive', 'centered') AS kind,
    low, high, scale, scale::FLOAT AS saved_scale
FROM fitted
WHERE k = 32
