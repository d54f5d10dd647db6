"""DuckDB SQL reference queries for model scoring. Trees are traversed with a recursive CTE."""

from txrisk.plans.evaluation_sql import AUC, CONFUSION_COUNTS, LOSS, MIDRANK
from txrisk.plans.features_sql import (
    EXPORT_FEATURES,
    FEATURES_ON_ARRIVAL,
    HISTORY_FEATURES,
    LABELLED_FEATURES,
    NUMBERED_LINES,
)
from txrisk.plans.profiling_sql import DAY_NO
from txrisk.plans.validation_sql import (
    VALIDATED_REQUESTS,
    KNOWN_TYPE,
    REQUEST_RECORDS,
    TYPED_RECORDS,
)
from txrisk.schema import NUMERIC_INPUTS

_SPLIT_FEATURE_CASES = " ".join(
    f"WHEN '{name}' THEN inputs.{name}::DOUBLE" for name in NUMERIC_INPUTS
)

# CTEs that score each row of ``inputs`` with the ``models`` whose vocabulary includes its type.
# ``leaves`` holds the leaf value from each tree, and ``scored`` holds the final ``score``.
WITH_SCORES = f"""
WITH RECURSIVE inputs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({{inputs}})),
nodes AS MATERIALIZED (SELECT row_number() OVER () AS node_id, * FROM model_nodes WHERE {{models}}),
splits AS MATERIALIZED (
    SELECT node.*, a.node_id AS left_id, b.node_id AS right_id
    FROM nodes node
        JOIN nodes a ON (a.model_version, a.tree_no, a.node_no)
            = (node.model_version, node.tree_no, node.left_no)
        JOIN nodes b ON (b.model_version, b.tree_no, b.node_no)
            = (node.model_version, node.tree_no, node.right_no)
), walk AS (
    SELECT row_no, node_id FROM inputs, nodes JOIN model_artifacts USING (model_version)
    WHERE node_no = 0 AND {KNOWN_TYPE}
    UNION ALL
    SELECT row_no, if(coalesce(if(
        feature = 'type',
        list_contains(left_types, type),
        CASE feature {_SPLIT_FEATURE_CASES} END < threshold
    ), missing_left), left_id, right_id)
    FROM walk JOIN splits USING (node_id) JOIN inputs USING (row_no)
), leaves AS (
    SELECT row_no, model_version, tree_no, leaf_value
    FROM walk JOIN nodes USING (node_id) WHERE left_no = -1
), scored AS (
    SELECT inputs.*, model_version,
        if(model_kind = 'boosted', 1 / (1 + exp(-total)), total / trees) AS score
    FROM (SELECT row_no, model_version, sum(leaf_value) AS total, count(*) AS trees
        FROM leaves GROUP BY row_no, model_version)
    JOIN model_artifacts USING (model_version) JOIN inputs USING (row_no)
)
"""

SERVING_MODEL_FILTER = "model_version = '0.1.0'"
_PARSEABLE_RECORDS = f"FROM ({TYPED_RECORDS}) WHERE len(unreadable) = 0"

# Each request with its response from each of the ``models``.
SCORED_REQUESTS = f"""
{WITH_SCORES.replace("{inputs}", REQUEST_RECORDS)}
SELECT judged.*, predictions, probabilities
FROM (FROM ({VALIDATED_REQUESTS}) WHERE {{models}}) judged LEFT JOIN (
    SELECT request_id, model_version, 200 AS status_code,
        list((score > 0.5)::INT ORDER BY record_no) AS predictions,
        list(score ORDER BY record_no) AS probabilities
    FROM scored GROUP BY request_id, model_version
) USING (request_id, model_version, status_code)
"""

RESPONSES = f"""
SELECT request_id, status_code, predictions,
    if(return_proba IS FALSE, NULL, probabilities) AS probabilities,
    if(status_code = 200, model_version, NULL) AS model_version
FROM ({SCORED_REQUESTS.format(models=SERVING_MODEL_FILTER)})
"""

RECORD_SCORES = f"""
{WITH_SCORES.format(inputs=_PARSEABLE_RECORDS, models="model_version = '0.2.0'")}
SELECT record_id, (score > 0.5)::INT AS prediction, score AS probability, model_version,
    CASE WHEN NOT {KNOWN_TYPE} THEN 'unknown_category' WHEN score IS NULL THEN 'not_numeric' END
        AS reject_reason
FROM batch_records LEFT JOIN (SELECT record_id, score FROM scored) USING (record_id),
    model_artifacts
WHERE model_version = '0.2.0'
"""

HISTORY_SCORES = f"""
{WITH_SCORES.format(inputs=HISTORY_FEATURES, models=SERVING_MODEL_FILTER)}
SELECT tx_id, {DAY_NO} AS day_no, score AS probability, (score > 0.5)::INT AS prediction,
    if(score IS NULL, 'unknown_category', NULL) AS reject_reason
FROM inputs LEFT JOIN (SELECT tx_id, score FROM scored) USING (tx_id)
"""

EXPORT_DECISIONS = f"""
{WITH_SCORES.format(inputs=EXPORT_FEATURES, models=SERVING_MODEL_FILTER)}
SELECT file_id, line_no, score AS probability, (score > 0.5)::INT AS prediction,
    coalesce(reject_reason, if(score IS NULL, 'unknown_category', NULL)) AS reject_reason
FROM ({NUMBERED_LINES}) LEFT JOIN (SELECT tx_id, score FROM scored) USING (tx_id)
"""

MODEL_QUALITY = f"""
{WITH_SCORES.format(inputs=LABELLED_FEATURES, models="true")}
SELECT model_version, (SELECT count(*) FROM inputs) - count(score) AS rejected_rows,
    {CONFUSION_COUNTS}, {AUC} AS auc, avg({LOSS}) FILTER (score IS NOT NULL) AS log_loss
FROM model_artifacts LEFT JOIN (
    SELECT model_version, score, is_fraud, {MIDRANK.format("model_version")} FROM scored
) USING (model_version)
GROUP BY model_version
"""

_AGREEMENT_AGGREGATES = """
    count(*) FILTER (a.score > 0.5 AND b.score > 0.5) AS both_flag,
    count(*) FILTER (a.score > 0.5 AND b.score <= 0.5) AS only_{},
    count(*) FILTER (a.score <= 0.5 AND b.score > 0.5) AS only_{},
    count(*) FILTER (a.score <= 0.5 AND b.score <= 0.5) AS neither_flags,
    avg(abs(a.score - b.score)) AS mean_gap, max(abs(a.score - b.score)) AS max_gap"""

SHADOW_COMPARISON = f"""
{WITH_SCORES.format(inputs=_PARSEABLE_RECORDS, models="model_version IN ('0.1.0', '0.2.0')")}
SELECT a.type, {_AGREEMENT_AGGREGATES.format("current", "candidate")}
FROM scored a JOIN scored b USING (record_id)
WHERE a.model_version = '0.1.0' AND b.model_version = '0.2.0'
GROUP BY a.type
"""

_ONLINE_OFFLINE_FEATURES = f"""
SELECT true AS live, * FROM ({FEATURES_ON_ARRIVAL})
UNION ALL SELECT false, * FROM ({HISTORY_FEATURES})
"""

DECISION_FLIPS = f"""
{WITH_SCORES.format(inputs=_ONLINE_OFFLINE_FEATURES, models=SERVING_MODEL_FILTER)}
SELECT {DAY_NO} AS day_no, {_AGREEMENT_AGGREGATES.format("live", "hindsight")}
FROM scored a JOIN scored b USING (tx_id, step) WHERE a.live AND NOT b.live
GROUP BY day_no
"""

BOOSTING_CURVE = f"""
{WITH_SCORES.format(inputs=LABELLED_FEATURES, models=SERVING_MODEL_FILTER)},
staged AS (
    SELECT tree_no + 1 AS round_no, is_fraud,
        1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY row_no ORDER BY tree_no))) AS score
    FROM leaves JOIN inputs USING (row_no)
), curve AS MATERIALIZED (
    SELECT round_no, avg({LOSS}) AS log_loss, {AUC} AS auc
    FROM (SELECT *, {MIDRANK.format("round_no")} FROM staged) GROUP BY round_no
), tracked AS (
    SELECT *, (
        SELECT first(round_no ORDER BY log_loss, round_no) FROM curve WHERE round_no <= now.round_no
    ) AS best_so_far
    FROM curve now
), stopped AS (
    SELECT coalesce(min(round_no) FILTER (round_no - best_so_far >= 50), max(round_no))
        AS last_round
    FROM tracked
)
SELECT round_no, log_loss, auc, round_no <= last_round AS reached,
    round_no = (SELECT best_so_far FROM tracked WHERE round_no = last_round) AS is_best
FROM tracked, stopped
"""
