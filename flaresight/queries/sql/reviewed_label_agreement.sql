WITH labelled AS (
    SELECT flareid, 'rule' AS origin, CASE WHEN is_valid THEN label END AS label
    FROM ${catalogue_rows}
    UNION ALL
    SELECT flareid, 'review', CASE WHEN label IN (0, 1) THEN label END FROM reviewed_flares
), verdicts AS (
    SELECT flareid, origin,
           CASE avg(label) WHEN 1 THEN 'strong' WHEN 0 THEN 'weak' ELSE 'mixed' END AS verdict
    FROM labelled
    WHERE label IS NOT NULL
    GROUP BY flareid, origin
)
SELECT coalesce(by_rule.verdict, 'none') AS rule_verdict,
       coalesce(by_review.verdict, 'none') AS reviewed_verdict, count(*) AS n_flares
FROM (SELECT DISTINCT flareid FROM labelled WHERE flareid IS NOT NULL) ids
LEFT JOIN verdicts by_rule ON by_rule.flareid = ids.flareid AND by_rule.origin = 'rule'
LEFT JOIN verdicts by_review ON by_review.flareid = ids.flareid AND by_review.origin = 'review'
GROUP BY ALL
