"""DuckDB reference SQL for the forest plot queries that don't train a model."""

from gleanery.plans.listening_sql import unit_hash_sql
from gleanery.sources.tables import PLOT_FEATURES

_WITH_PLOTS = f"""
WITH complete AS (
    SELECT plot_id, CASE WHEN cover_type BETWEEN 1 AND 7 THEN cover_type - 1 END AS label,
        [{", ".join(PLOT_FEATURES)}] AS v,
        coalesce(list_position(v[11:14], 1), 0) - 1 AS wilderness,
        coalesce(list_position(v[15:54], 1), 0) - 1 AS soil,
        {unit_hash_sql("plot_id")} AS draw
    FROM cover_plots WHERE list_count(v) = 54
), labelled AS (
    SELECT *, CASE WHEN draw < 0.8 THEN 'train' WHEN draw < 0.9 THEN 'validation' ELSE 'test' END
        AS split
    FROM complete WHERE label IS NOT NULL
), classes AS (SELECT range::INTEGER AS label FROM range(7))"""

COLLAPSED_PLOTS = f"""
{_WITH_PLOTS}
SELECT plot_id, label, (v[1:10] || [wilderness, soil])::DOUBLE[] AS features FROM complete
"""

PLOT_SPLIT = f"{_WITH_PLOTS} SELECT plot_id, label, split FROM labelled"

CLASS_PRIORS = f"""
{_WITH_PLOTS}, counts AS (
    SELECT label, count(*) FILTER (split = 'train') AS n_train,
        count(*) FILTER (split = 'validation') AS n_validation
    FROM classes LEFT JOIN labelled USING (label) GROUP BY label
), shares AS (
    SELECT *, n_train / greatest(sum(n_train) OVER (), 1) AS train_share,
        n_validation / greatest(sum(n_validation) OVER (), 1) AS validation_share
    FROM counts
)
SELECT *, sum(train_share * validation_share) OVER () AS baseline_accuracy FROM shares
"""

LOOKUP_BASELINE = f"""
{_WITH_PLOTS}, counts AS (
    SELECT wilderness, soil, label, count(*) AS n FROM labelled WHERE split = 'train' GROUP BY ALL
), commonest AS (
    SELECT wilderness, soil, first(label ORDER BY n DESC, label) AS choice FROM counts GROUP BY ALL
), predicted AS (
    SELECT label AS actual, coalesce(
        choice, (SELECT label FROM counts GROUP BY label ORDER BY sum(n) DESC, label LIMIT 1), 0
    ) AS prediction
    FROM labelled LEFT JOIN commonest USING (wilderness, soil) WHERE split = 'validation'
), tally AS (
    SELECT label, count(*) FILTER (actual = label) AS n_actual,
        count(*) FILTER (prediction = label) AS n_predicted,
        count(*) FILTER (actual = prediction) AS n_correct
    FROM classes LEFT JOIN predicted ON label IN (actual, prediction) GROUP BY label
)
SELECT *, n_correct / greatest(n_predicted, 1) AS "precision",
    n_correct / greatest(n_actual, 1) AS recall,
    sum(n_correct) OVER () / greatest(sum(n_actual) OVER (), 1) AS accuracy
FROM tally
"""

BEST_SPLITS = f"""
{_WITH_PLOTS}, cells AS (
    SELECT label, unnest(range(54))::INTEGER AS feature, unnest(v) AS threshold FROM labelled
), sides AS (
    SELECT DISTINCT feature, threshold,
        [{", ".join(f"count(*) FILTER (label = {i}) OVER rising" for i in range(7))}] AS below,
        [{", ".join(f"count(*) FILTER (label = {i}) OVER whole" for i in range(7))}] AS total
    FROM cells
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY threshold)
), shares AS (
    SELECT feature, threshold, list_sum(below)::BIGINT AS n_left,
        list_sum(total)::BIGINT - n_left AS n_right,
        [
            [n / list_sum(side) FOR n IN side IF n > 0]
            FOR side IN [total, below, [total[i] - below[i] FOR i IN range(1, 8)]]
        ] AS parts
    FROM sides WHERE below <> total
), impurities AS (
    SELECT *, unnest(['gini', 'entropy']) AS impurity, unnest([
        [1 - list_sum([p * p FOR p IN part]) FOR part IN parts],
        [-list_sum([p * log2(p) FOR p IN part]) FOR part IN parts]
    ]) AS of_part
    FROM shares
), best AS (
    SELECT feature, impurity, threshold,
        of_part[1] - (n_left * of_part[2] + n_right * of_part[3]) / (n_left + n_right) AS gain,
        n_left, n_right
    FROM impurities QUALIFY gain >= max(gain) OVER (PARTITION BY feature, impurity) - 1e-12
)
SELECT * FROM best QUALIFY threshold = min(threshold) OVER (PARTITION BY feature, impurity)
"""
