WITH verdicts AS (
    SELECT archive_dir, shaped,
        unnest(['shape', 'pt', 'flag_sum', 'one_hot', 'undefined', 'narrowing']) AS rule_name,
        unnest([
            NOT shaped, bad_pt, NOT flags_add_up, NOT one_hot, jets[59] <> 0,
            len([v FOR v IN flatten(constituents) || jets
                 IF isfinite(v) AND try_cast(v AS FLOAT)::DOUBLE IS DISTINCT FROM v]) > 0
        ]) AS broken
    FROM judged_jets
)
SELECT archive_dir, rule_name, count(*) FILTER (shaped OR rule_name = 'shape') AS checked,
    count(*) FILTER ((shaped OR rule_name = 'shape') AND broken) AS violations
FROM verdicts
GROUP BY ALL
