"""Reference DuckDB SQL for the batch queries, used by the tests to compute expected results.

The queries favour simplicity, using whole-series windows, and share no code with the Spark jobs. Shared subqueries
are defined first.
"""

THREE_METRICS = ("value", "ram_pct", "network_in")
TEN_FEATURES = "w_mean, w_std, w_min, w_max, w_p95, velocity, ratio, hour_of_day, ema_divergence, rolling_var"
SIX_FEATURES = "w_mean, w_std, velocity, ratio, ema_divergence, rolling_var"

SERIES_WINDOW = "PARTITION BY series_id ORDER BY idx"


def last(num_rows: int) -> str:
    return f"({SERIES_WINDOW} ROWS {num_rows - 1} PRECEDING)"


def incident_within(horizon: int) -> str:
    return f"coalesce(max((label = 1)::INT) OVER ({SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING), 0)"


def share(numerator: str, denominator: str) -> str:
    return (
        f"CASE WHEN {denominator} = 0 THEN 0 ELSE ({numerator}) / ({denominator}) END"
    )


def with_row_index(source: str, order_by: str = "ts, reading_id") -> str:
    """Add the zero-based row index ``idx`` and the row count ``n`` within each series."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY {order_by}) - 1 AS idx,
               count(*) OVER (PARTITION BY series_id) AS n
        FROM {source})"""


def filter_and_reindex(source: str, condition: str) -> str:
    filtered = (
        f"(SELECT * EXCLUDE (idx, n), idx AS old_idx FROM {source} WHERE {condition})"
    )
    return f"(SELECT * EXCLUDE (old_idx) FROM {with_row_index(filtered, 'old_idx')})"


def all_readings(table: str, metrics: tuple[str, ...] = ("value",)) -> str:
    finite_or_null = ", ".join(
        f"CASE WHEN isfinite({metric}) THEN {metric} END AS {metric}"
        for metric in metrics
    )
    return with_row_index(f"(SELECT * REPLACE ({finite_or_null}) FROM {table})")


def finite_readings(table: str, metrics: tuple[str, ...] = ("value",)) -> str:
    return with_row_index(
        f"(FROM {table} WHERE {' AND '.join(f'isfinite({metric})' for metric in metrics)})"
    )


def on_time_readings(table: str) -> str:
    return f"(FROM {table} WHERE arrived_at <= ts + INTERVAL 1 HOUR)"


def with_zscores(source: str, window: int = 288) -> str:
    return f"""(
        SELECT * EXCLUDE (flat),
               CASE WHEN flat THEN 0 * (value + baseline_mean)
                    ELSE (value - baseline_mean) / (baseline_std + 1e-8) END AS z
        FROM (
            SELECT *, CASE WHEN count(value) OVER w >= {window // 2} THEN avg(value) OVER w END AS baseline_mean,
                   CASE WHEN count(value) OVER w >= {window // 2} THEN stddev_samp(value) OVER w END AS baseline_std,
                   min(value) OVER w = max(value) OVER w AS flat
            FROM {source} WINDOW w AS {last(window)}))"""


def with_labels(source: str, window: int = 288) -> str:
    return f"""(
        SELECT *, coalesce(abs(z) > z_cut, false)::INT AS label
        FROM (
            SELECT *, if(count(*) FILTER (abs(z) > 3) OVER (PARTITION BY series_id) >= 5, 3.0, 2.5)::DOUBLE AS z_cut
            FROM {with_zscores(source, window)}))"""


def history_ema(source: str, metric: str, span: int) -> str:
    """Select ``series_id``, ``idx`` and ``ema_<span>``, in 1,000-row chunks so the powers do not overflow a double."""
    decay = f"(1 - 2 / {span + 1})"
    return f"""(
        WITH paged AS (
            SELECT series_id, idx,
                   sum({metric} * pow({decay}, -(idx % 1000))) OVER w * pow({decay}, idx % 1000) AS total
            FROM {source} WINDOW w AS (PARTITION BY series_id, idx // 1000 ORDER BY idx))
        SELECT here.series_id, here.idx,
               (here.total + coalesce(sum(ends.total * pow({decay}, here.idx - ends.idx)), 0))
                   * (1 - {decay}) / (1 - pow({decay}, here.idx + 1)) AS ema_{span}
        FROM paged here
        LEFT JOIN (FROM paged WHERE idx % 1000 = 999) ends ON ends.series_id = here.series_id AND ends.idx < here.idx
        GROUP BY here.series_id, here.idx, here.total)"""


def with_history_emas(source: str, metric: str = "value") -> str:
    return f"""(
        FROM {source}
        JOIN {history_ema(source, metric, 12)} USING (series_id, idx)
        JOIN {history_ema(source, metric, 288)} USING (series_id, idx))"""


def features(source: str, metric: str, scope: str) -> str:
    """Select ``series_id``, ``idx``, ``ts``, ``lookback`` and one metric's ten features, from the 288th row on."""

    def window_ema(span: int) -> str:
        weights = f"[pow(1 - 2 / {span + 1}, 287 - place) FOR place IN range(288)]"
        return f"list_dot_product(lookback, {weights}) / list_sum({weights})"

    source = with_history_emas(source, metric) if scope == "history" else source
    divergence = (
        "ema_12 - ema_288"
        if scope == "history"
        else f"{window_ema(12)} - {window_ema(288)}"
    )
    return f"""(
        SELECT series_id, idx, ts, lookback,
               list_avg(lookback) AS w_mean, list_stddev_pop(lookback) AS w_std,
               list_min(lookback) AS w_min, list_max(lookback) AS w_max, w_p95,
               lookback[288] - lookback[288 - 71] AS velocity,
               list_avg(lookback[277:288]) / (list_avg(lookback) + 1e-8) AS ratio,
               hour(ts)::INT AS hour_of_day, {divergence} AS ema_divergence,
               list_var_samp(lookback[265:288]) AS rolling_var
        FROM (
            SELECT *, list({metric}) OVER w AS lookback, quantile_cont({metric}, 0.95) OVER w AS w_p95
            FROM {source} WINDOW w AS {last(288)})
        WHERE idx >= 287)"""


def extra_features(source: str, scope: str) -> str:
    return " UNION ALL ".join(
        f"SELECT series_id, idx, '{metric}' AS metric, {SIX_FEATURES} FROM {features(source, metric, scope)}"
        for metric in THREE_METRICS[1:]
    )


def feature_vectors(source: str, metrics: tuple[str, ...], scope: str) -> str:
    """Select ``series_id``, ``idx`` and ``features``, omitting any extra metric that is null in a series."""
    joins = "".join(
        f"""
        LEFT JOIN (
            SELECT series_id, idx, [{SIX_FEATURES}] AS {metric}
            FROM {features(f"(FROM {source} WHERE {metric} IS NOT NULL)", metric, scope)}) USING (series_id, idx)"""
        for metric in metrics[1:]
    )
    arrays = ", ".join(["lookback", f"[{TEN_FEATURES}]", *metrics[1:]])
    return f"(SELECT series_id, idx, list_concat({arrays}) AS features FROM {features(source, 'value', scope)} {joins})"


def decision_paths(samples: str, model: str) -> str:
    """Select every node each feature vector visits, with the feature its parent ``tested`` and the weight ``change``."""
    return f"""(
        WITH RECURSIVE
        sample AS MATERIALIZED (SELECT *, row_number() OVER () AS sample_no FROM {samples}),
        node AS MATERIALIZED (
            SELECT tree_no, node_no, node.feature, node.cut, node.low, node.high, node.weight
            FROM (
                SELECT tree_no, unnest(range(len(tree.nodes))) AS node_no, unnest(tree.nodes) AS node
                FROM (
                    SELECT unnest(range(len(trees))) AS tree_no, unnest(trees) AS tree
                    FROM stored_models WHERE model_name = '{model}'))),
        input AS MATERIALIZED (
            FROM (SELECT sample_no, unnest(range(len(features))) AS feature, unnest(features) AS x FROM sample)
            WHERE feature IN (SELECT feature FROM node)),
        step AS (
            SELECT sample_no, tree_no, feature, cut, low, high, weight, NULL::INT AS tested, 0::DOUBLE AS change
            FROM (SELECT sample_no, 0 AS node_no FROM sample) JOIN node USING (node_no)
            UNION ALL
            SELECT step.sample_no, node.tree_no, node.feature, node.cut, node.low, node.high, node.weight,
                   step.feature, node.weight - step.weight
            FROM step
            JOIN input ON input.sample_no = step.sample_no AND input.feature = step.feature
            JOIN node ON node.tree_no = step.tree_no AND node.node_no = if(x <= step.cut, step.low, step.high))
        SELECT series_id, idx, feature, weight, tested, change FROM step JOIN sample USING (sample_no))"""


def scores(samples: str, model: str) -> str:
    return f"""(
        SELECT series_id, idx, 1 / (1 + exp(-sum(weight))) AS score
        FROM {decision_paths(samples, model)} WHERE feature IS NULL GROUP BY series_id, idx)"""


LATEST_THRESHOLDS = """(
    SELECT series_id, max(saved_at) AS saved_at, first(threshold ORDER BY saved_at DESC) AS saved
    FROM threshold_saves GROUP BY series_id)"""

THRESHOLD_OR_DEFAULT = "CASE WHEN saved IS NULL OR isnan(saved) THEN 0.5 ELSE saved END"


def with_thresholds(source: str) -> str:
    return f"""(
        SELECT * EXCLUDE (saved_at, saved), {THRESHOLD_OR_DEFAULT} AS threshold
        FROM {source} LEFT JOIN {LATEST_THRESHOLDS} USING (series_id))"""


def with_streaks(scored: str) -> str:
    """Add ``threshold`` and ``streak``, the count of consecutive warnings. A score below the threshold resets it."""
    return f"""(
        SELECT * EXCLUDE (run),
               count(*) FILTER (score >= threshold) OVER (PARTITION BY series_id, run ORDER BY idx) AS streak
        FROM (SELECT *, count(*) FILTER (score < threshold) OVER ({SERIES_WINDOW}) AS run FROM {with_thresholds(scored)}))"""


def confusion_counts(predicted: str) -> str:
    return f"""
        count(*) FILTER ({predicted} AND target = 1) AS tp,
        count(*) FILTER ({predicted} AND target = 0) AS fp,
        count(*) FILTER (NOT {predicted} AND target = 1) AS fn,
        count(*) FILTER (NOT {predicted} AND target = 0) AS tn"""


PRECISION_AND_RECALL = (
    f"{share('tp', 'tp + fp')} AS precision, {share('tp', 'tp + fn')} AS recall"
)
F1 = f"{share('2 * tp', '2 * tp + fp + fn')} AS f1"
FPR = f"{share('fp', 'fp + tn')} AS fpr"

LOGGED_SCORES = (
    "(SELECT DISTINCT reading_id, score FROM score_log WHERE isfinite(score))"
)

SCORED_SAMPLES = f"""(
    SELECT series_id, idx, n, score, target
    FROM (SELECT *, {incident_within(6)} AS target FROM {with_row_index("fleet_readings")})
    JOIN {LOGGED_SCORES} USING (reading_id)
    WHERE idx + 6 < n)"""


def threshold_curve(samples: str) -> str:
    """Select ``tp``, ``fp`` and the class counts per series, using each distinct score as the ``threshold``."""
    return f"""(
        SELECT DISTINCT series_id, score AS threshold,
               count(*) FILTER (target = 1) OVER higher AS tp, count(*) FILTER (target = 0) OVER higher AS fp,
               count(*) FILTER (target = 1) OVER whole AS positives,
               count(*) FILTER (target = 0) OVER whole AS negatives
        FROM {samples}
        WINDOW whole AS (PARTITION BY series_id), higher AS (PARTITION BY series_id ORDER BY score DESC))"""


def youden_thresholds(samples: str) -> str:
    return f"""(
        SELECT series_id, least(positives, negatives) = 0 AS fallback,
               CASE WHEN least(positives, negatives) = 0 THEN 0.5
                    WHEN max(tp * negatives - fp * positives) <= 0 THEN 'inf'::DOUBLE
                    ELSE first(threshold ORDER BY tp * negatives - fp * positives DESC, threshold DESC) END AS threshold
        FROM {threshold_curve(samples)} GROUP BY series_id, positives, negatives)"""


def area(samples: str) -> str:
    """Compute ``roc_auc`` per series from the rank sum of the positive samples."""
    return f"""(
        SELECT series_id, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
               (sum(midrank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY series_id ORDER BY score)
                      + (count(*) OVER (PARTITION BY series_id, score) - 1) / 2 AS midrank
            FROM {samples})
        GROUP BY series_id)"""


def _parse_number(column: str) -> str:
    text = f"trim(fields[list_position(header, '{column}')], ' ')"
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def _parse_csv_lines(table: str) -> str:
    """Parse each CSV line into ``fields`` and typed columns, and join its file's ``header``."""
    raw_ts = "fields[list_position(header, 'timestamp')]"
    return rf"""(
        WITH split AS (
            SELECT *, [if(field LIKE '"%', replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field)
                       FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)] AS fields
            FROM {table})
        SELECT *, {_parse_number("value")} AS value, {_parse_number("ram_pct")} AS ram_pct, {_parse_number("network_in")} AS network_in,
               CASE {_parse_number("label")} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS label,
               CASE WHEN regexp_full_match({raw_ts}, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
                    THEN try_cast({raw_ts} AS TIMESTAMP) END AS ts
        FROM split LEFT JOIN (SELECT file_name, fields AS header FROM split WHERE line_no = 1) USING (file_name))"""


def _valid_csv_rows(table: str, required_columns: str) -> str:
    return f"""(
        SELECT file_name, file_name AS series_id, line_no, ts, value, ram_pct, network_in, label
        FROM {_parse_csv_lines(table)}
        WHERE file_name LIKE '%.csv' AND list_has_all(header, [{required_columns}])
          AND line_no > 1 AND len(fields) = len(header) AND ts IS NOT NULL)"""


_METRIC_ROWS = with_row_index(
    _valid_csv_rows("metric_csv", "'timestamp', 'value'"), "ts, line_no"
)

SCAN_METRICS_CSV = (
    f"SELECT file_name, idx, ts, value, ram_pct, network_in FROM {_METRIC_ROWS}"
)

SCAN_FLEET_CSV = f"""
SELECT file_name, idx, ts, value, ram_pct, network_in, label
FROM {with_row_index(_valid_csv_rows("fleet_csv", "'timestamp', 'value', 'label'"), "line_no")}"""

VALIDATE_METRIC_FILES = f"""
WITH line AS (
    SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN line = '' THEN 'empty'
                   WHEN len(fields) <> len(header) THEN 'width'
                   WHEN ts IS NULL THEN 'time' ELSE 'good' END AS kind,
           CASE WHEN file_name NOT LIKE '%.csv' THEN 'not csv'
                WHEN header IS NULL OR NOT list_has_all(header, ['timestamp', 'value']) THEN 'bad header' END AS problem
    FROM {_parse_csv_lines("metric_csv")}),
counted AS (
    SELECT file_name, count(*) FILTER (kind = 'empty') AS empty_lines, count(*) FILTER (kind = 'width') AS bad_width,
           count(*) FILTER (kind = 'time') AS bad_time, count(*) FILTER (kind = 'good') AS accepted,
           count(*) FILTER (kind = 'good' AND value IS NOT NULL
                            AND (ram_pct IS NOT NULL OR NOT list_contains(header, 'ram_pct'))
                            AND (network_in IS NOT NULL OR NOT list_contains(header, 'network_in'))) AS complete
    FROM line WHERE problem IS NULL GROUP BY file_name)
SELECT file_name, coalesce(problem, if(complete < 294, 'too short', 'ok')) AS status,
       empty_lines, bad_width, bad_time, accepted, complete
FROM (SELECT DISTINCT file_name, problem FROM line) LEFT JOIN counted USING (file_name)"""

FLEET_LABEL_PROFILE = f"""
SELECT coalesce(name, 'TOTAL') AS file_name, count(*) AS n_rows, count(*) FILTER (label = 1) AS incidents,
       100 * incidents / n_rows AS rate_pct
FROM (SELECT file_name AS name, label FROM ({SCAN_FLEET_CSV})) GROUP BY ROLLUP (name) HAVING count(*) > 0"""

INCIDENT_POINTS = f"""
SELECT file_name, idx, ts, value, z, z_cut
FROM {with_labels(f"(SELECT * EXCLUDE (label) FROM {_METRIC_ROWS})")} WHERE label = 1"""

WRITE_METRICS_CSV = """
SELECT series_id, ts, CASE WHEN isfinite(value) THEN value END AS value,
       CASE WHEN isfinite(ram_pct) THEN ram_pct END AS ram_pct,
       CASE WHEN isfinite(network_in) THEN network_in END AS network_in
FROM host_readings"""

_CPU_READINGS = all_readings("cpu_readings")

_EVENTS = """(
    SELECT event_type AS series_id, ts, event_id, CASE WHEN isfinite(value) THEN value END AS value
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL)"""

_LABELLED_READINGS = f"(SELECT * EXCLUDE (label), label AS supplied FROM {all_readings('fleet_readings')})"

ORDER_SERIES = f"SELECT series_id, idx, reading_id, ts, value FROM {_CPU_READINGS}"

ROLLING_ZSCORE = f"SELECT series_id, idx, ts, baseline_mean, baseline_std, z FROM {with_zscores(_CPU_READINGS)}"

ADAPTIVE_Z_THRESHOLD = f"""
WITH setting AS (
    SELECT series_id, z, unnest([3.0, 3.0, 5.0])::DOUBLE AS z_start, unnest([2.5, 1.5, 2.5])::DOUBLE AS z_floor
    FROM {with_zscores(_CPU_READINGS)}),
tried AS (
    SELECT series_id, z_start, z_floor, z_start - 0.5 * lowerings AS z_cut, lowerings::INT AS lowerings,
           count(*) FILTER (abs(z) > z_start - 0.5 * lowerings) AS incidents
    FROM (SELECT *, unnest(range(((z_start - z_floor) * 2)::INT + 1)) AS lowerings FROM setting)
    GROUP BY series_id, z_start, z_floor, lowerings)
FROM tried WHERE incidents >= 5 OR z_cut = z_floor
QUALIFY row_number() OVER (PARTITION BY series_id, z_start, z_floor ORDER BY lowerings) = 1"""

INCIDENT_LABELS = (
    f"SELECT series_id, idx, ts, z_cut, label FROM {with_labels(_CPU_READINGS)}"
)

EVENT_INCIDENT_COUNTS = f"""
SELECT series_id AS event_type, count(*) AS n_rows, z_cut, count(*) FILTER (label = 1) AS incidents
FROM {with_labels(with_row_index(_EVENTS, "ts, event_id, value NULLS FIRST"), window=48)} GROUP BY series_id, z_cut"""

FIRST_INCIDENT_CONTEXT = f"""
SELECT series_id, idx, (idx - min(idx) FILTER (label = 1) OVER (PARTITION BY series_id))::INT AS rel_idx,
       ts, value, label
FROM {with_labels(_CPU_READINGS)} QUALIFY rel_idx BETWEEN -100 AND 99"""

INCIDENT_INTERVALS = f"""
SELECT series_id, min(idx) AS start_idx, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS ticks, max(value) AS peak
FROM (
    SELECT *, count(*) FILTER (label IS DISTINCT FROM 1) OVER ({SERIES_WINDOW}) AS run
    FROM {all_readings("fleet_readings")})
WHERE label = 1 GROUP BY series_id, run"""

LABEL_AGREEMENT = f"""
SELECT series_id, z_cut,
       count(*) FILTER (supplied = 1 AND label = 1) AS in_both,
       count(*) FILTER (supplied = 0 AND label = 1) AS derived_only,
       count(*) FILTER (supplied = 1 AND label = 0) AS supplied_only,
       count(*) FILTER (supplied = 0 AND label = 0) AS in_neither,
       count(*) FILTER (supplied IS NULL OR supplied NOT IN (0, 1)) AS unreviewed
FROM {with_labels(_LABELLED_READINGS)} GROUP BY series_id, z_cut"""

_READINGS_WITH_METRIC_FLAGS = f"""(
    SELECT *, count(ram_pct) OVER whole > 0 AS has_ram, count(network_in) OVER whole > 0 AS has_network
    FROM {all_readings("fleet_readings", THREE_METRICS)} WINDOW whole AS (PARTITION BY series_id))"""

_IS_COMPLETE = "value IS NOT NULL AND (ram_pct IS NOT NULL) = has_ram AND (network_in IS NOT NULL) = has_network"

_WITH_SAMPLES = f"""
WITH kept AS MATERIALIZED {filter_and_reindex(_READINGS_WITH_METRIC_FLAGS, _IS_COMPLETE)},
samples AS (
    SELECT series_id, idx, ts, {incident_within(6)} AS target, idx - 287 >= 4 * (n - 293) // 5 AS is_test
    FROM kept QUALIFY idx BETWEEN 287 AND n - 7)"""

TRAINING_SAMPLES = f"""{_WITH_SAMPLES}
SELECT series_id, idx, ts, features, target
FROM samples JOIN {feature_vectors("kept", THREE_METRICS, "history")} USING (series_id, idx)"""

HORIZON_TARGETS = f"""
SELECT series_id, idx, reading_id, CASE WHEN idx + 6 < n THEN {incident_within(6)} END AS target,
       {incident_within(12)} AS outcome
FROM {with_row_index("fleet_readings")}"""

CHRONOLOGICAL_SPLIT = f"""
SELECT series_id, idx, ts, if(idx - 287 < 4 * (n - 293) // 5, 'train', 'test') AS split
FROM {finite_readings("cpu_readings")} WHERE idx BETWEEN 287 AND n - 7"""

SERIES_STATUS = f"""{_WITH_SAMPLES}
SELECT series_id, count(target) AS samples, count(*) FILTER (target = 1) AS positives,
       count(*) FILTER (is_test) AS test_size, count(*) FILTER (is_test AND target = 1) AS test_incidents,
       CASE WHEN count(target) = 0 THEN 'Too short' WHEN max(target) = 0 THEN 'No Incidents in data'
            WHEN count(DISTINCT target) FILTER (is_test) < 2 THEN 'No Incidents in Test Set'
            ELSE 'SUCCESS' END AS status
FROM (SELECT DISTINCT series_id FROM fleet_readings) LEFT JOIN samples USING (series_id) GROUP BY series_id"""

BALANCED_CLASS_WEIGHTS = f"""{_WITH_SAMPLES}
SELECT series_id, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
       if(positives BETWEEN 1 AND negatives, negatives / positives, 1) AS positive_weight,
       if(negatives BETWEEN 1 AND positives, positives / negatives, 1) AS negative_weight
FROM samples WHERE NOT is_test GROUP BY series_id"""

LATEST_TICKS = f"""
SELECT series_id, (n - 1 - idx)::INT AS age, reading_id, ts, value
FROM {finite_readings("cpu_readings")} WHERE n - idx <= 338"""

_WITH_CPU = f"WITH kept AS MATERIALIZED {finite_readings('cpu_readings')}"
_WITH_HOSTS = f"WITH kept AS MATERIALIZED {finite_readings('host_readings')}"

LOOKBACK_WINDOWS = f"""{_WITH_HOSTS}
SELECT series_id, idx, ts, list(value) OVER {last(288)} AS lookback FROM kept QUALIFY idx >= 287"""

PRIMARY_FEATURES = f"{_WITH_CPU} SELECT series_id, idx, ts, {TEN_FEATURES} FROM {features('kept', 'value', 'history')}"

SERVING_FEATURES = f"{_WITH_HOSTS} SELECT series_id, idx, ts, {TEN_FEATURES} FROM {features('kept', 'value', 'window')}"

EXTRA_METRIC_FEATURES = f"""
WITH kept AS MATERIALIZED {finite_readings("host_readings", THREE_METRICS)}
{extra_features("kept", "history")}"""

WINDOW_QUANTILES = f"""{_WITH_CPU}
SELECT series_id, idx, quantile_cont(value, 0.75) OVER w AS q75, quantile_cont(value, 0.90) OVER w AS q90,
       quantile_cont(value, 0.95) OVER w AS q95
FROM kept WINDOW w AS {last(288)} QUALIFY idx >= 287"""

EMA_DIVERGENCE = f"""{_WITH_CPU}
SELECT series_id, idx, ema_12 AS ema_fast, ema_288 AS ema_slow, ema_12 - ema_288 AS divergence
FROM {with_history_emas("kept")}"""

EMA_CROSSOVERS = f"""{_WITH_CPU}
SELECT series_id, idx, ts, if(ema_12 > ema_288, 'up', 'down') AS direction, ema_12 - ema_288 AS divergence
FROM {with_history_emas("kept")} WHERE abs(ema_12 - ema_288) > 1e-6
QUALIFY (ema_12 > ema_288) <> lag(ema_12 > ema_288) OVER ({SERIES_WINDOW})"""

ROLLING_VOLATILITY = f"""{_WITH_CPU}
SELECT series_id, idx, rolling_var,
       CASE WHEN idx >= 287 THEN list_sum([size / 288 * log2(288 / size) FOR size IN map_values(bins)]) END AS entropy
FROM (
    SELECT *, coalesce(var_samp(value) OVER {last(24)}, 0) AS rolling_var,
           histogram(least(greatest(floor(value / 5), 0), 19)::INT) OVER {last(288)} AS bins
    FROM kept)"""

_POOLED_SAMPLES = f"(SELECT * REPLACE ('TOTAL' AS series_id) FROM {SCORED_SAMPLES})"
_WARNING_CONFUSION_COUNTS = confusion_counts("score >= threshold")


def _holdout_youden_j(thresholds: str) -> str:
    return f"""(
        SELECT series_id, threshold, tp / (tp + fn) - fp / (fp + tn) AS j
        FROM (
            SELECT series_id, threshold, {_WARNING_CONFUSION_COUNTS}
            FROM late JOIN {thresholds} USING (series_id) WHERE NOT fallback GROUP BY series_id, threshold))"""


CONFUSION_METRICS = f"""
SELECT *, {PRECISION_AND_RECALL}, {F1}, {FPR}, tp > 0 AND 5 * tp >= 4 * (tp + fn) AS recall_met
FROM (SELECT series_id, {_WARNING_CONFUSION_COUNTS} FROM {with_thresholds(SCORED_SAMPLES)} GROUP BY series_id)"""

CLASSIFICATION_REPORT = f"""
WITH class AS (
    SELECT series_id, entry::VARCHAR AS entry, {PRECISION_AND_RECALL}, {F1}, tp + fn AS support, tp
    FROM (
        SELECT series_id, entry, count(*) FILTER (guess = entry AND target = entry) AS tp,
               count(*) FILTER (guess = entry AND target <> entry) AS fp,
               count(*) FILTER (guess <> entry AND target = entry) AS fn
        FROM (SELECT *, (score >= threshold)::INT AS guess, unnest([0, 1]) AS entry FROM {with_thresholds(SCORED_SAMPLES)})
        GROUP BY series_id, entry)
    WHERE tp + fp + fn > 0)
SELECT * EXCLUDE (tp) FROM class
UNION ALL
SELECT series_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM class GROUP BY series_id
UNION ALL
SELECT series_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM class GROUP BY series_id
UNION ALL
SELECT series_id, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT FROM class GROUP BY series_id"""

ROC_CURVE = f"""
WITH point AS {threshold_curve(SCORED_SAMPLES)}
SELECT series_id, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM (
    (SELECT * FROM point WINDOW w AS (PARTITION BY series_id ORDER BY threshold DESC)
     QUALIFY coalesce(lag(tp) OVER w + lead(tp) OVER w <> 2 * tp OR lag(fp) OVER w + lead(fp) OVER w <> 2 * fp, true))
    UNION ALL
    SELECT DISTINCT series_id, 'inf'::DOUBLE, 0, 0, positives, negatives FROM point)"""

ROC_AUC = f"""
SELECT false AS is_total, * FROM {area(SCORED_SAMPLES)}
UNION ALL
SELECT true, 'TOTAL', coalesce(max(positives), 0), coalesce(max(negatives), 0), max(roc_auc) FROM {area(_POOLED_SAMPLES)}"""

YOUDEN_THRESHOLD = f"""
SELECT series_id, threshold, avg((score >= threshold)::INT) FILTER (target = 1) AS tpr,
       avg((score >= threshold)::INT) FILTER (target = 0) AS fpr, fallback
FROM {SCORED_SAMPLES} JOIN {youden_thresholds(SCORED_SAMPLES)} USING (series_id) GROUP BY series_id, threshold, fallback"""

RECALL_TARGET_THRESHOLD = f"""
SELECT series_id, threshold, tp + fp AS warnings, tp / (tp + fp) AS precision, tp / positives AS recall,
       {share("fp", "negatives")} AS fpr
FROM {threshold_curve(SCORED_SAMPLES)} WHERE positives > 0 AND 5 * tp >= 4 * positives
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY threshold DESC) = 1"""

PRECISION_RECALL_CURVE = f"""
SELECT threshold, tp, fp, tp / (tp + fp) AS precision, {share("tp", "positives")} AS recall FROM {threshold_curve(_POOLED_SAMPLES)}"""

THRESHOLD_HOLDOUT_CHECK = f"""
WITH cases AS MATERIALIZED {filter_and_reindex(SCORED_SAMPLES, "true")},
early AS (FROM cases WHERE idx < 4 * n // 5),
late AS (FROM cases WHERE idx >= 4 * n // 5 + 6)
SELECT series_id, honest.threshold, honest.j AS late_j, best.threshold AS hindsight_threshold, best.j AS hindsight_j
FROM {_holdout_youden_j(youden_thresholds("early"))} honest JOIN {_holdout_youden_j(youden_thresholds("late"))} best USING (series_id)"""

WRITE_FLEET_REPORT = f"""
WITH cases AS MATERIALIZED {filter_and_reindex(SCORED_SAMPLES, "true")},
test AS (FROM cases WHERE idx >= 4 * n // 5),
success AS (
    SELECT series_id, {PRECISION_AND_RECALL}, {FPR}, roc_auc, threshold,
           tp + fp + fn + tn AS test_size, tp + fn AS test_incidents, tp + fp AS alerts_fired
    FROM (
        SELECT series_id, threshold, {_WARNING_CONFUSION_COUNTS}
        FROM test JOIN {youden_thresholds("test")} USING (series_id) WHERE NOT fallback GROUP BY series_id, threshold)
    JOIN {area("test")} USING (series_id))
SELECT false AS is_average, series_id,
       CASE WHEN test_size IS NOT NULL THEN 'SUCCESS'
            WHEN series_id IN (SELECT series_id FROM cases WHERE target = 1) THEN 'No Incidents in Test Set'
            ELSE 'No Incidents in data' END AS status,
       success.* EXCLUDE (series_id)
FROM (SELECT DISTINCT series_id FROM fleet_readings) LEFT JOIN success USING (series_id)
UNION ALL
SELECT true, 'AVERAGE', NULL, avg(precision), avg(recall), avg(fpr), avg(roc_auc), NULL, NULL, NULL, NULL
FROM success HAVING count(*) > 0"""

_SCORES = "(SELECT DISTINCT reading_id, series_id, ts, score FROM score_log WHERE isfinite(score))"

SCORED_TIMELINE = f"""
SELECT reading_id, series_id, ts, CASE WHEN isfinite(value) THEN value END AS value, label, score, threshold,
       score >= threshold AS warning, score > threshold AS above
FROM {with_thresholds("fleet_readings")} JOIN {LOGGED_SCORES} USING (reading_id)"""

THRESHOLD_WARNINGS_AS_OF = f"""
SELECT reading_id, scored.series_id, ts, score, saved_at, {THRESHOLD_OR_DEFAULT} AS threshold, score >= threshold AS warning
FROM {_SCORES} scored
ASOF LEFT JOIN (SELECT series_id, saved_at, threshold AS saved FROM threshold_saves) save
    ON save.series_id = scored.series_id AND ts >= saved_at"""

DEBOUNCED_ALERTS_WITHOUT_MESSAGE = f"""
SELECT reading_id, series_id, ts, score, threshold, streak FROM {with_streaks(with_row_index(_SCORES))} WHERE streak >= 3"""

DAILY_ALERT_COUNTS = f"""
SELECT series_id, ts::DATE AS day, count(*) AS ticks, count(*) FILTER (score >= threshold) AS warnings,
       count(*) FILTER (streak >= 3) AS alerts, count(*) FILTER (streak = 3) AS episodes
FROM {with_streaks(with_row_index(_SCORES))} GROUP BY ALL"""

DEBOUNCE_SWEEP = f"""
SELECT *, {PRECISION_AND_RECALL}
FROM (
    SELECT in_a_row::INT AS in_a_row, {confusion_counts("streak >= in_a_row")}
    FROM range(1, 7) choice (in_a_row)
    LEFT JOIN (SELECT *, unnest(range(1, 7)) AS in_a_row FROM {with_streaks(SCORED_SAMPLES)}) USING (in_a_row)
    GROUP BY in_a_row)"""

DETECTION_LEAD_TIME = f"""
WITH marked AS MATERIALIZED {with_row_index("fleet_readings")},
scored AS (FROM marked JOIN {LOGGED_SCORES} USING (reading_id)),
alert AS (FROM {with_streaks("scored")} WHERE streak >= 3),
onset AS (SELECT * FROM marked QUALIFY label = 1 AND lag(label) OVER ({SERIES_WINDOW}) IS DISTINCT FROM 1)
SELECT onset.series_id, onset.idx AS start_idx, onset.ts AS start_ts, (onset.idx - min(alert.idx))::INT AS lead_ticks,
       (epoch_us(onset.ts) - epoch_us(arg_min(alert.ts, alert.idx))) / 60e6 AS lead_minutes
FROM onset LEFT JOIN alert ON alert.series_id = onset.series_id AND alert.idx BETWEEN onset.idx - 6 AND onset.idx - 1
GROUP BY onset.series_id, onset.idx, onset.ts"""

INCIDENT_INTERVAL_RECALL = f"""
SELECT grouping(host) = 1 AS is_total, coalesce(host, 'TOTAL') AS series_id, count(start_idx) AS incidents,
       count(lead_ticks) AS caught, caught / nullif(incidents, 0) AS recall
FROM (SELECT DISTINCT series_id AS host FROM fleet_readings) LEFT JOIN ({DETECTION_LEAD_TIME}) ON series_id = host
GROUP BY ROLLUP (host)"""
_WITH_THREE_METRICS = (
    f"WITH kept AS MATERIALIZED {finite_readings('host_readings', THREE_METRICS)}"
)


def _latest_scored(num_rows: int) -> str:
    latest = f"(FROM kept WHERE n - idx <= {num_rows})"
    samples = f"(FROM {feature_vectors('kept', ('value',), 'window')} SEMI JOIN {latest} USING (series_id, idx))"
    return with_streaks(
        f"(FROM kept JOIN {scores(samples, 'cpu')} USING (series_id, idx))"
    )


def _backtest(table: str, metrics: tuple[str, ...], model: str) -> str:
    is_complete = " AND ".join(f"{metric} IS NOT NULL" for metric in metrics)
    complete_readings = filter_and_reindex(
        with_labels(all_readings(table, metrics)), is_complete
    )
    return f"""
WITH kept AS MATERIALIZED {filter_and_reindex(complete_readings, "n >= 360 AND idx >= 4 * n // 5 - 288")},
scored AS (
    FROM (SELECT *, {incident_within(12)} AS target FROM kept QUALIFY idx + 12 < n)
    JOIN {scores(feature_vectors("kept", metrics, "history"), model)} USING (series_id, idx))
SELECT series_id, idx, ts, value, label, target, score, threshold, score > threshold AS above, streak >= 3 AS alert
FROM {with_streaks("scored")}"""


def _scores_for_scope(scope: str) -> str:
    return f"""(
        SELECT series_id, idx, ema_divergence, score
        FROM {features("kept", "value", scope)}
        JOIN {scores(feature_vectors("kept", ("value",), scope), "cpu")} USING (series_id, idx))"""


SCORE_HISTORY = f"""{_WITH_THREE_METRICS}
SELECT series_id, idx, ts, score
FROM kept JOIN {scores(feature_vectors("kept", THREE_METRICS, "history"), "multi")} USING (series_id, idx)"""

LATEST_RISK = f"""{_WITH_CPU}
SELECT series_id, ts, score, threshold, score >= threshold AS warning, streak = 3 AS alert
FROM {_latest_scored(3)} WHERE idx = n - 1"""

RECENT_INFERENCE_REPORT_WITHOUT_MESSAGE = f"""
WITH kept AS MATERIALIZED (
    SELECT *, {incident_within(12)} AS actual
    FROM {filter_and_reindex(with_labels(all_readings("cpu_readings")), "value IS NOT NULL")})
SELECT series_id, idx, ts, score, threshold, streak, actual FROM {_latest_scored(338)} WHERE streak >= 3"""

BACKTEST_STORED_MODEL = f"""
SELECT *, {PRECISION_AND_RECALL}, {F1}, {FPR}
FROM (
    SELECT series_id, threshold, count(*) AS samples, count(*) FILTER (alert) AS alerts_fired, {confusion_counts("alert")}
    FROM ({_backtest("cpu_readings", ("value",), "cpu")}) GROUP BY series_id, threshold)"""

BACKTEST_TIMELINE = _backtest("host_readings", THREE_METRICS, "multi")

ALERT_ATTRIBUTION = f"""{_WITH_THREE_METRICS},
explained AS (
    SELECT series_id, idx, 1 / (1 + exp(-sum(weight) FILTER (feature IS NULL))) AS score,
           sum(if(tested <= 297, change, 0)) AS value_part, sum(if(tested BETWEEN 298 AND 303, change, 0)) AS ram_part,
           sum(if(tested >= 304, change, 0)) AS network_part
    FROM {decision_paths(feature_vectors("kept", THREE_METRICS, "history"), "multi")} GROUP BY series_id, idx)
SELECT series_id, idx, ts, score, value_part, ram_part, network_part,
       CASE greatest(value_part, ram_part, network_part)
            WHEN value_part THEN 'value' WHEN ram_part THEN 'ram_pct' ELSE 'network_in' END AS top_metric
FROM {with_streaks("explained")} JOIN kept USING (series_id, idx) WHERE streak >= 3"""

SERVING_SKEW = f"""{_WITH_CPU}
SELECT series_id, count(*) AS ticks, max(abs(trained.ema_divergence - served.ema_divergence)) AS max_feature_gap,
       avg(abs(trained.ema_divergence - served.ema_divergence)) AS mean_feature_gap,
       max(abs(trained.score - served.score)) AS max_score_gap,
       count(*) FILTER ((trained.score >= threshold) <> (served.score >= threshold)) AS flips
FROM {with_thresholds(_scores_for_scope("history"))} trained JOIN {_scores_for_scope("window")} served USING (series_id, idx)
GROUP BY series_id"""


def _features_with_missing_values(metric: str, feature_names: str) -> str:
    """Select ``series_id``, ``idx`` and the given features of ``kept`` as a list, null where an input is missing."""
    ema_inputs = f"(SELECT *, coalesce({metric}, 0) AS amount, ({metric} NOTNULL)::INT AS weight FROM kept)"
    return f"""(
        SELECT series_id, idx, lookback AS {metric}_lookback, [{feature_names}]::DOUBLE[] AS {metric}_features
        FROM (
            SELECT series_id, idx, lookback, list_avg(whole) AS w_mean, list_stddev_pop(whole) AS w_std,
                   list_min(whole) AS w_min, list_max(whole) AS w_max, if(whole NOTNULL, p95, NULL) AS w_p95,
                   lookback[288] - lookback[288 - 71] AS velocity,
                   list_avg(whole[277:288]) / (list_avg(whole) + 1e-8) AS ratio, hour(ts) AS hour_of_day,
                   ema_divergence, coalesce(list_var_samp(lookback[265:288]), 0) AS rolling_var
            FROM (
                SELECT series_id, idx, sums.ts, list(sums.{metric}) OVER w AS lookback,
                       if(count(sums.{metric}) OVER w = 288, lookback, NULL) AS whole,
                       quantile_cont(sums.{metric}, 0.95) OVER w AS p95,
                       last_value(
                           if(sums.weight = 1, sums.ema_12 / weights.ema_12 - sums.ema_288 / weights.ema_288, NULL)
                           IGNORE NULLS) OVER ({SERIES_WINDOW}) AS ema_divergence
                FROM {with_history_emas(ema_inputs, "amount")} sums
                JOIN {with_history_emas(ema_inputs, "weight")} weights USING (series_id, idx)
                WINDOW w AS {last(288)})
            WHERE idx >= 287))"""


_SCORES_WITH_MISSING_VALUES = scores(
    "(SELECT *, [coalesce(x, 0) FOR x IN inputs] AS features FROM gappy)", "multi"
)

ALERT_THROUGH_MISSING_METRICS = f"""
WITH kept AS MATERIALIZED {all_readings("host_readings", THREE_METRICS)},
gappy AS MATERIALIZED (
    SELECT series_id, idx, list_concat(value_lookback, value_features, ram_pct_features, network_in_features) AS inputs
    FROM {_features_with_missing_values("value", TEN_FEATURES)}
    JOIN {_features_with_missing_values("ram_pct", SIX_FEATURES)} USING (series_id, idx)
    JOIN {_features_with_missing_values("network_in", SIX_FEATURES)} USING (series_id, idx))
SELECT series_id, idx, ts, (310 - list_count(inputs))::INT AS missing_inputs, score, threshold, streak,
       streak >= 3 AS alert
FROM {with_streaks(_SCORES_WITH_MISSING_VALUES)} JOIN gappy USING (series_id, idx) JOIN kept USING (series_id, idx)"""

RESAMPLE_AND_LABEL = f"""
WITH filled AS (
    SELECT series_id, time_bucket(INTERVAL 5 MINUTE, ts) AS slot_ts, count(*) AS readings, avg(value) AS value
    FROM (SELECT DISTINCT * FROM cpu_readings WHERE isfinite(value)) GROUP BY ALL),
slots AS (
    SELECT series_id, unnest(generate_series(min(slot_ts), max(slot_ts), INTERVAL 5 MINUTE)) AS slot_ts
    FROM filled GROUP BY series_id)
SELECT series_id, idx, slot_ts, coalesce(readings, 0) AS readings, value, z_cut, label,
       CASE WHEN idx + 6 < n THEN {incident_within(6)} END AS target
FROM {with_labels(with_row_index("slots LEFT JOIN filled USING (series_id, slot_ts)", "slot_ts"))}"""

CADENCE_AUDIT = """
WITH step AS (
    SELECT series_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY series_id ORDER BY ts))) / 1e6 AS seconds
    FROM (SELECT DISTINCT series_id, ts FROM cpu_readings)),
spacing AS (
    SELECT series_id, count(*) FILTER (seconds > 300) AS long_steps, count(*) FILTER (seconds < 300) AS short_steps,
           max(seconds) AS longest_step
    FROM step GROUP BY series_id)
SELECT series_id, count(*) AS n_rows, count(*) - count(*) FILTER (isfinite(value)) AS missing_values,
       count(*) - count(DISTINCT reading_id) AS repeated_rows,
       count(DISTINCT reading_id) - count(DISTINCT ts) AS repeated_times, long_steps, short_steps, longest_step,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (isfinite(value)) >= 294 AS long_enough
FROM cpu_readings JOIN spacing USING (series_id) GROUP BY series_id, long_steps, short_steps, longest_step"""

AUTOCORRELATION = f"""
WITH centred AS MATERIALIZED (
    SELECT series_id, idx, value - avg(value) OVER whole AS d, min(value) OVER whole < max(value) OVER whole AS varies
    FROM {finite_readings("cpu_readings")} WINDOW whole AS (PARTITION BY series_id)),
sums AS (
    SELECT later.series_id, lag, later.varies, sum(later.d * earlier.d) AS total
    FROM (SELECT *, unnest(range(401)) AS lag FROM centred) later
    JOIN centred earlier ON earlier.series_id = later.series_id AND earlier.idx = later.idx - lag
    GROUP BY ALL)
SELECT series_id, lag::INT AS lag,
       CASE WHEN varies THEN total / first(total) OVER (PARTITION BY series_id ORDER BY lag) END AS acf
FROM sums"""

LEADING_INDICATOR_LAGS = f"""
WITH host AS MATERIALIZED {all_readings("host_readings", THREE_METRICS)},
wanted AS (
    SELECT *, unnest(range(51)) AS lag FROM (SELECT *, unnest(['ram_pct', 'network_in']) AS metric FROM host)),
pair AS (
    SELECT wanted.series_id, metric, lag, wanted.value AS x, if(metric = 'ram_pct', host.ram_pct, host.network_in) AS y
    FROM wanted LEFT JOIN host ON host.series_id = wanted.series_id AND host.idx = wanted.idx - lag)
SELECT series_id, metric, lag::INT AS lag, count(x + y) AS pairs,
       CASE WHEN min(x + 0 * y) < max(x + 0 * y) AND min(y + 0 * x) < max(y + 0 * x) THEN corr(x, y) END AS correlation
FROM pair GROUP BY series_id, metric, lag"""

HOURLY_PROFILE = f"""
SELECT series_id, hour(ts)::INT AS hour_of_day, count(*) AS n_rows, avg(value) AS mean_value,
       count(*) FILTER (label = 1) AS incidents
FROM {with_labels(all_readings("cpu_readings"))} GROUP BY ALL"""

BASELINE_DRIFT = f"""
WITH ranked AS (
    SELECT series_id, saved_at, value, ts <= saved_at AS is_base,
           count(*) FILTER (ts <= saved_at) OVER whole AS base_rows,
           count(*) FILTER (ts > saved_at) OVER whole AS recent_rows,
           count(*) FILTER (ts <= saved_at) OVER lower AS base_below,
           count(*) FILTER (ts > saved_at) OVER lower AS recent_below
    FROM cpu_readings JOIN {LATEST_THRESHOLDS} USING (series_id) WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY series_id), lower AS (PARTITION BY series_id ORDER BY value))
SELECT series_id, saved_at AS trained_at, base_rows, recent_rows,
       avg(value) FILTER (is_base) AS base_mean, avg(value) FILTER (NOT is_base) AS recent_mean,
       max(abs(base_below / base_rows - recent_below / recent_rows)) AS distance,
       4 * max(abs(base_below * recent_rows - recent_below * base_rows)) > base_rows * recent_rows AS drifted
FROM ranked WHERE base_rows > 0 AND recent_rows > 0 GROUP BY series_id, saved_at, base_rows, recent_rows"""

MERGE_DAILY_READINGS = """
SELECT series_id, ts, reading_id, CASE WHEN isfinite(value) THEN value END AS value, arrived_at
FROM cpu_readings
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY arrived_at DESC, reading_id DESC) = 1"""

REFRESH_LABELS_DAILY = f"""
WITH everything AS (SELECT DISTINCT * FROM cpu_readings),
earlier AS (FROM everything WHERE arrived_at < (SELECT max(ts)::DATE FROM cpu_readings))
SELECT reading_id, final.series_id, final.ts, final.label,
       CASE WHEN stored.label IS NULL THEN 'inserted' WHEN stored.label <> final.label THEN 'updated'
            ELSE 'kept' END AS action
FROM {with_labels(all_readings("everything"))} final
LEFT JOIN {with_labels(all_readings("earlier"))} stored USING (reading_id)"""

UPSERT_THRESHOLDS = f"""
SELECT series_id, coalesce(threshold, saved) AS threshold, saved AS previous,
       CASE WHEN fallback IS NULL THEN 'kept' WHEN saved_at IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM {LATEST_THRESHOLDS} FULL JOIN {youden_thresholds(SCORED_SAMPLES)} USING (series_id)"""
