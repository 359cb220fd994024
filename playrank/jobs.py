"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir/<name>.parquet``
and returns the job's result as a DataFrame.  Jobs that must persist output write it below a
fresh run folder inside the shared checkpoint folder (``spark.checkpoint.dir``).

Beside a job whose result can be stated in SQL sits a ``*_SQL`` constant: the same result in
DuckDB SQL over views named after the tables.  The test-suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.operators import approx, content, evaluate, prepare, profile, quality, recommend
from playrank.operators import model as fm
from playrank.operators import activity, history, selection, sessions, together
from playrank.plans import batch_job, promotion
from playrank.streaming import interactions as stream_log
from playrank.streaming import sessions as stream_sessions
from playrank.streaming.session_table import SessionTable
from playrank.runtime import run_folder
from playrank.sources import interactions as src


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _log(spark, data_dir):
    return read_table(spark, data_dir, "interaction_log")


# ---------------------------------------------------------------------------------------------
# Shared SQL: the prepared play rows (dictionaries, log hours, md5 split)
# ---------------------------------------------------------------------------------------------

PREPARED_PLAY_ROWS_CTE = """
play AS (SELECT user_id, game_name, value FROM interaction_log WHERE behaviour = 'play'),
udict AS (SELECT user_id AS label, COUNT(*) AS row_count,
                 CAST(row_number() OVER (ORDER BY COUNT(*) DESC, user_id) - 1 AS INTEGER) AS idx
          FROM play WHERE user_id IS NOT NULL GROUP BY user_id),
gdict AS (SELECT game_name AS label, COUNT(*) AS row_count,
                 CAST(row_number() OVER (ORDER BY COUNT(*) DESC, game_name) - 1 AS INTEGER) AS idx
          FROM play WHERE game_name IS NOT NULL GROUP BY game_name),
prepared AS (
  SELECT p.user_id, p.game_name, p.value,
         CASE WHEN p.value > -1 THEN ln(1 + CAST(p.value AS DOUBLE)) END AS log_hours,
         CAST(COALESCE(u.idx, (SELECT COUNT(*) FROM udict)) AS INTEGER) AS user_idx,
         CAST(COALESCE(g.idx, (SELECT COUNT(*) FROM gdict)) AS INTEGER) AS game_idx,
         CASE WHEN CAST('0x' || substr(md5('42|' || COALESCE(p.user_id, '') || '|'
                                           || COALESCE(p.game_name, '')), 1, 8) AS BIGINT) % 100 < 80
              THEN 'train' ELSE 'test' END AS split
  FROM play p LEFT JOIN udict u ON p.user_id = u.label LEFT JOIN gdict g ON p.game_name = g.label)
"""


# ---------------------------------------------------------------------------------------------
# Loading
# ---------------------------------------------------------------------------------------------

def load_interaction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the headerless export lines (``log_lines``) and store them as the interaction table."""
    lines = read_table(spark, data_dir, "log_lines")
    target = run_folder(spark, "interactions") + "/interaction_table"
    return src.store_interaction_export(lines, target)


def interactions_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the interaction log as the session view ``interactions`` and select it."""
    src.register_interactions_view(_log(spark, data_dir), "interactions")
    return spark.sql("SELECT user_id, game_name, behaviour, value FROM interactions")


INTERACTIONS_SQL_VIEW_SQL = "SELECT user_id, game_name, behaviour, value FROM interaction_log"


# ---------------------------------------------------------------------------------------------
# Preparation
# ---------------------------------------------------------------------------------------------

def filter_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play rows of the log: member, game and hours."""
    return prepare.filter_play(_log(spark, data_dir))


FILTER_PLAY_SQL = ("SELECT user_id, game_name, value FROM interaction_log "
                   "WHERE behaviour = 'play'")


def filter_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows of the log: member, game and value."""
    return prepare.filter_purchase(_log(spark, data_dir))


FILTER_PURCHASE_SQL = ("SELECT user_id, game_name, value FROM interaction_log "
                       "WHERE behaviour = 'purchase'")


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play rows with log-scaled hours."""
    return prepare.log_transform(prepare.filter_play(_log(spark, data_dir)))


LOG_TRANSFORM_SQL = """
SELECT user_id, game_name, value,
       CASE WHEN value > -1 THEN ln(1 + CAST(value AS DOUBLE)) END AS log_hours
FROM interaction_log WHERE behaviour = 'play'
"""


def cap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play hours clipped from above at 200."""
    play = prepare.filter_play(_log(spark, data_dir))
    return prepare.cap_values(play, "value", 200.0).select("user_id", "game_name", "value_capped")


CAP_VALUES_SQL = """
SELECT user_id, game_name,
       CASE WHEN value > 200 THEN 200.0 ELSE CAST(value AS DOUBLE) END AS value_capped
FROM interaction_log WHERE behaviour = 'play'
"""


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered member and game dictionaries fitted on the play rows."""
    dicts = prepare.encode_ids(prepare.filter_play(_log(spark, data_dir)))
    return prepare.dictionary_rows(dicts)


ENCODE_IDS_SQL = f"""
WITH {PREPARED_PLAY_ROWS_CTE}
SELECT 'user' AS kind, label, idx, row_count FROM udict
UNION ALL
SELECT 'game' AS kind, label, idx, row_count FROM gdict
"""


def apply_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows encoded with the dictionaries fitted on play rows."""
    log = _log(spark, data_dir)
    dicts = prepare.encode_ids(prepare.filter_play(log))
    return prepare.apply_encoding(prepare.filter_purchase(log), dicts)


APPLY_ENCODING_SQL = f"""
WITH {PREPARED_PLAY_ROWS_CTE}
SELECT p.user_id, p.game_name, p.value,
       CAST(COALESCE(u.idx, (SELECT COUNT(*) FROM udict)) AS INTEGER) AS user_idx,
       CAST(COALESCE(g.idx, (SELECT COUNT(*) FROM gdict)) AS INTEGER) AS game_idx
FROM interaction_log p LEFT JOIN udict u ON p.user_id = u.label
     LEFT JOIN gdict g ON p.game_name = g.label
WHERE p.behaviour = 'purchase'
"""


def extract_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-to-label lookups of the encoded play rows."""
    play = prepare.filter_play(_log(spark, data_dir))
    dicts = prepare.encode_ids(play)
    return prepare.extract_labels(prepare.apply_encoding(play, dicts))


EXTRACT_LABELS_SQL = f"""
WITH {PREPARED_PLAY_ROWS_CTE}
SELECT DISTINCT 'user' AS kind, user_idx AS idx, user_id AS label FROM prepared
UNION ALL
SELECT DISTINCT 'game' AS kind, game_idx AS idx, game_name AS label FROM prepared
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play rows labelled 'train' or 'test' by the portable md5 split."""
    return prepare.train_test_split(prepare.filter_play(_log(spark, data_dir)))


TRAIN_TEST_SPLIT_SQL = f"""
WITH {PREPARED_PLAY_ROWS_CTE}
SELECT user_id, game_name, value, split FROM prepared
"""


def prepare_play_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded, log-scaled, split play rows; writes the tables and dictionaries."""
    prepared, _ = prepare.prepare_play_training_set(
        _log(spark, data_dir), out_dir=run_folder(spark, "prepared"))
    return prepared


PREPARE_PLAY_TRAINING_SET_SQL = f"""
WITH {PREPARED_PLAY_ROWS_CTE}
SELECT user_id, game_name, value, log_hours, user_idx, game_idx, split FROM prepared
"""


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play rows on each side of the split."""
    return profile.split_sizes(prepare.split_play_rows(_log(spark, data_dir)))


SPLIT_SIZES_SQL = f"""
WITH {PREPARED_PLAY_ROWS_CTE}
SELECT s.split, CAST(COUNT(p.split) AS BIGINT) AS row_count
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN prepared p ON p.split = s.split
GROUP BY s.split
"""


# ---------------------------------------------------------------------------------------------
# Profile
# ---------------------------------------------------------------------------------------------

def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, members and games of the whole log and of its play rows."""
    return profile.dataset_overview(_log(spark, data_dir))


DATASET_OVERVIEW_SQL = """
SELECT 'all' AS scope, COUNT(*) AS row_count,
       COUNT(DISTINCT user_id) + MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS user_count,
       COUNT(DISTINCT game_name) + MAX(CASE WHEN game_name IS NULL THEN 1 ELSE 0 END) AS item_count
FROM interaction_log
UNION ALL
SELECT 'play', COUNT(*),
       COUNT(DISTINCT user_id) + COALESCE(MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END), 0),
       COUNT(DISTINCT game_name) + COALESCE(MAX(CASE WHEN game_name IS NULL THEN 1 ELSE 0 END), 0)
FROM interaction_log WHERE behaviour = 'play'
"""


def behaviour_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, members and games per exact behaviour value."""
    return profile.behaviour_breakdown(_log(spark, data_dir))


BEHAVIOUR_BREAKDOWN_SQL = """
SELECT behaviour, COUNT(*) AS row_count, COUNT(DISTINCT user_id) AS unique_users,
       COUNT(DISTINCT game_name) AS unique_games
FROM interaction_log GROUP BY behaviour
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct games played per member."""
    return profile.user_activity(_log(spark, data_dir))


USER_ACTIVITY_SQL = """
SELECT user_id, COUNT(DISTINCT game_name) AS games_played
FROM interaction_log WHERE behaviour = 'play' GROUP BY user_id
"""


def play_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of play hours and log-scaled hours."""
    return profile.play_summary_stats(_log(spark, data_dir))


PLAY_SUMMARY_STATS_SQL = """
WITH p AS (SELECT CAST(value AS DOUBLE) AS value,
                  CASE WHEN value > -1 THEN ln(1 + CAST(value AS DOUBLE)) END AS log_hours
           FROM interaction_log WHERE behaviour = 'play')
SELECT 'value' AS "column", COUNT(value) AS count, AVG(value) AS mean, STDDEV_SAMP(value) AS stddev,
       MIN(value) AS min, MAX(value) AS max FROM p
UNION ALL
SELECT 'log_hours', COUNT(log_hours), AVG(log_hours), STDDEV_SAMP(log_hours), MIN(log_hours),
       MAX(log_hours) FROM p
"""


def _histogram_sql(values_sql: str, n: int) -> str:
    return f"""
WITH x AS ({values_sql}),
r0 AS (SELECT MIN(x) AS lo0, MAX(x) AS hi0 FROM x),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0 WHERE lo0 IS NOT NULL),
b AS (SELECT CAST(LEAST(FLOOR((x.x - r.lo) / (r.hi - r.lo) * {n}), {n - 1}) AS INTEGER) AS bin
      FROM x, r),
s AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi FROM r, range(0, {n}) t(i))
SELECT s.bin, s.lo + s.bin * ((s.hi - s.lo) / {n}) AS lower,
       CASE WHEN s.bin = {n - 1} THEN s.hi ELSE s.lo + (s.bin + 1) * ((s.hi - s.lo) / {n}) END AS upper,
       CAST((SELECT COUNT(*) FROM b WHERE b.bin = s.bin) AS BIGINT) AS count
FROM s
"""


def hours_histogram_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-bin histogram of play hours capped at 200."""
    return profile.hours_histogram_capped(_log(spark, data_dir), 200.0, 60)


HOURS_HISTOGRAM_CAPPED_SQL = _histogram_sql(
    "SELECT CASE WHEN value > 200 THEN 200.0 ELSE CAST(value AS DOUBLE) END AS x "
    "FROM interaction_log WHERE behaviour = 'play' AND value IS NOT NULL", 60)


def hours_histogram_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-bin histogram of ln(1 + play hours)."""
    return profile.hours_histogram_log(_log(spark, data_dir), 60)


HOURS_HISTOGRAM_LOG_SQL = _histogram_sql(
    "SELECT ln(1 + CAST(value AS DOUBLE)) AS x "
    "FROM interaction_log WHERE behaviour = 'play' AND value > -1", 60)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histogram of distinct games per member, capped at 50."""
    return profile.user_activity_histogram(_log(spark, data_dir), 50, 50)


USER_ACTIVITY_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(LEAST(COUNT(DISTINCT game_name), 50) AS DOUBLE) AS x "
    "FROM interaction_log WHERE behaviour = 'play' GROUP BY user_id", 50)


def top_items_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 games with the most total play hours."""
    return profile.top_items_by_hours(_log(spark, data_dir), 20)


TOP_ITEMS_BY_HOURS_SQL = """
WITH g AS (
  SELECT game_name, COUNT(DISTINCT user_id) AS unique_players,
         SUM(CAST(value AS DECIMAL(20, 2))) AS s, COUNT(value) AS n
  FROM interaction_log WHERE behaviour = 'play' GROUP BY game_name),
t AS (SELECT game_name, unique_players, CAST(ROUND(s, 1) AS DOUBLE) AS total_hours,
             CAST(ROUND(s / NULLIF(n, 0), 1) AS DOUBLE) AS avg_hours_per_player FROM g)
SELECT CAST(row_number() OVER (ORDER BY total_hours DESC NULLS LAST, game_name ASC NULLS LAST) AS INTEGER)
         AS rank, game_name, unique_players, total_hours, avg_hours_per_player
FROM t ORDER BY total_hours DESC NULLS LAST, game_name ASC NULLS LAST LIMIT 20
"""


# ---------------------------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------------------------

def validate_interaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each schema or domain rule of the log."""
    return quality.validate_interaction_log(_log(spark, data_dir))


VALIDATE_INTERACTION_LOG_SQL = """
WITH t AS (SELECT COUNT(*) AS total_rows,
  SUM(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS null_user_id,
  SUM(CASE WHEN game_name IS NULL THEN 1 ELSE 0 END) AS null_game_name,
  SUM(CASE WHEN behaviour IS NULL THEN 1 ELSE 0 END) AS null_behaviour,
  SUM(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_value,
  SUM(CASE WHEN behaviour IS NOT NULL AND behaviour NOT IN ('purchase', 'play') THEN 1 ELSE 0 END)
    AS unknown_behaviour,
  SUM(CASE WHEN value < 0 THEN 1 ELSE 0 END) AS negative_value,
  SUM(CASE WHEN behaviour = 'purchase' AND value IS NOT NULL AND value <> 1 THEN 1 ELSE 0 END)
    AS purchase_value_not_one,
  SUM(CASE WHEN regexp_matches(user_id, '^\\s|\\s$') OR regexp_matches(game_name, '^\\s|\\s$')
      THEN 1 ELSE 0 END) AS untrimmed_text
  FROM interaction_log),
rep AS (SELECT COALESCE(SUM(n - 1), 0) AS repeated_row
        FROM (SELECT COUNT(*) AS n FROM interaction_log GROUP BY user_id, game_name, behaviour, value)),
orph AS (SELECT COUNT(*) AS play_without_purchase FROM interaction_log p
         WHERE p.behaviour = 'play' AND p.user_id IS NOT NULL AND p.game_name IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM interaction_log q WHERE q.behaviour = 'purchase'
                           AND q.user_id = p.user_id AND q.game_name = p.game_name))
SELECT rule, CAST(violations AS BIGINT) AS violations, CAST(total_rows AS BIGINT) AS total_rows FROM (
  SELECT 'null_user_id' AS rule, null_user_id AS violations, total_rows FROM t
  UNION ALL SELECT 'null_game_name', null_game_name, total_rows FROM t
  UNION ALL SELECT 'null_behaviour', null_behaviour, total_rows FROM t
  UNION ALL SELECT 'null_value', null_value, total_rows FROM t
  UNION ALL SELECT 'unknown_behaviour', unknown_behaviour, total_rows FROM t
  UNION ALL SELECT 'negative_value', negative_value, total_rows FROM t
  UNION ALL SELECT 'purchase_value_not_one', purchase_value_not_one, total_rows FROM t
  UNION ALL SELECT 'untrimmed_text', untrimmed_text, total_rows FROM t
  UNION ALL SELECT 'repeated_row', repeated_row, total_rows FROM t, rep
  UNION ALL SELECT 'play_without_purchase', play_without_purchase, total_rows FROM t, orph)
"""


def quarantine_invalid_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows unfit for training with the first check they fail; writes clean and quarantined logs."""
    _, quarantined = quality.quarantine_invalid_interactions(
        _log(spark, data_dir), run_folder(spark, "quarantine"))
    return quarantined


QUARANTINE_INVALID_INTERACTIONS_SQL = """
SELECT * FROM (
  SELECT user_id, game_name, behaviour, value,
         CASE WHEN user_id IS NULL THEN 'null_user_id'
              WHEN game_name IS NULL THEN 'null_game_name'
              WHEN value IS NULL THEN 'null_value'
              WHEN behaviour IS NULL OR behaviour NOT IN ('purchase', 'play') THEN 'bad_behaviour'
              WHEN value < 0 THEN 'negative_value'
              WHEN behaviour = 'purchase' AND value <> 1 THEN 'purchase_value_not_one'
         END AS reason
  FROM interaction_log) WHERE reason IS NOT NULL
"""


def deduplicate_play_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (member, game) play pair with exact repeats dropped."""
    return quality.deduplicate_play_pairs(_log(spark, data_dir))


DEDUPLICATE_PLAY_PAIRS_SQL = """
WITH d AS (SELECT user_id, game_name, value, COUNT(*) AS copies FROM interaction_log
           WHERE behaviour = 'play' AND user_id IS NOT NULL AND game_name IS NOT NULL
             AND value IS NOT NULL
           GROUP BY user_id, game_name, value)
SELECT user_id, game_name, SUM(CAST(value AS DOUBLE)) AS hours, COUNT(*) AS source_rows,
       CAST(SUM(copies - 1) AS BIGINT) AS dropped_repeats
FROM d GROUP BY user_id, game_name
"""


def orphan_play_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play rows whose member never logged a purchase of that game."""
    return quality.orphan_play_rows(_log(spark, data_dir))


ORPHAN_PLAY_ROWS_SQL = """
SELECT p.user_id, p.game_name, p.value FROM interaction_log p
WHERE p.behaviour = 'play' AND p.user_id IS NOT NULL AND p.game_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM interaction_log q WHERE q.behaviour = 'purchase'
                  AND q.user_id = p.user_id AND q.game_name = p.game_name)
"""


def unknown_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged titles missing from the catalogue, with a near match."""
    return quality.unknown_catalog_titles(_log(spark, data_dir),
                                          read_table(spark, data_dir, "game_catalog"))


UNKNOWN_CATALOG_TITLES_SQL = r"""
WITH t AS (SELECT game_name, COUNT(*) AS rows FROM interaction_log WHERE game_name IS NOT NULL
           GROUP BY game_name),
u AS (SELECT * FROM t WHERE game_name NOT IN (SELECT game_name FROM game_catalog)),
f AS (SELECT lower(regexp_replace(game_name, '^\s+|\s+$', '', 'g')) AS k, MIN(game_id) AS id
      FROM game_catalog GROUP BY 1)
SELECT u.game_name, u.rows, f.id AS near_match_game_id
FROM u LEFT JOIN f ON lower(regexp_replace(u.game_name, '^\s+|\s+$', '', 'g')) = f.k
"""


def repair_interaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with spelling variants of ids, titles and behaviours repaired, stored as a table for training."""
    return quality.repair_interaction_log(_log(spark, data_dir), read_table(spark, data_dir, "game_catalog"),
                                          run_folder(spark, "repaired") + "/interaction_table")


REPAIR_INTERACTION_LOG_SQL = r"""
WITH c AS (SELECT *, lower(regexp_replace(game_name, '^\s+|\s+$', '', 'g')) AS k FROM game_catalog WHERE game_name IS NOT NULL),
f AS (SELECT k, arg_min(game_name, game_id) AS close FROM c GROUP BY k),
r AS (SELECT regexp_replace(l.user_id, '^\s+|\s+$', '', 'g') AS user_id,
             CASE WHEN l.game_name IN (SELECT game_name FROM c) THEN l.game_name ELSE COALESCE(f.close, l.game_name) END AS game_name,
             lower(regexp_replace(l.behaviour, '^\s+|\s+$', '', 'g')) AS behaviour, l.value,
             l.user_id AS u, l.game_name AS g, l.behaviour AS b
      FROM interaction_log l LEFT JOIN f ON lower(regexp_replace(l.game_name, '^\s+|\s+$', '', 'g')) = f.k)
SELECT user_id, game_name, behaviour, value,
       user_id IS DISTINCT FROM u OR game_name IS DISTINCT FROM g OR behaviour IS DISTINCT FROM b AS repaired
FROM r
"""


def games_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of games that at least 1 % of the buying members own both of, with their lift."""
    return together.games_bought_together(_log(spark, data_dir), 1.0)


GAMES_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT user_id, game_name FROM interaction_log
           WHERE behaviour = 'purchase' AND user_id IS NOT NULL AND game_name IS NOT NULL),
m AS (SELECT COUNT(DISTINCT user_id) AS n FROM o),
t AS (SELECT game_name, COUNT(*) AS owners FROM o GROUP BY game_name),
p AS (SELECT a.game_name AS game_a, b.game_name AS game_b, COUNT(*) AS n
      FROM o a JOIN o b ON a.user_id = b.user_id AND a.game_name < b.game_name GROUP BY 1, 2)
SELECT game_a, game_b, ta.owners AS owners_a, tb.owners AS owners_b, p.n AS owners_both,
       CAST(p.n AS DOUBLE) * m.n / (CAST(ta.owners AS DOUBLE) * tb.owners) AS lift
FROM p JOIN t ta ON ta.game_name = game_a JOIN t tb ON tb.game_name = game_b, m WHERE p.n * 100 >= m.n
"""


def purchase_play_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: buyers, players and how many buyers played."""
    return quality.purchase_play_conversion(_log(spark, data_dir))


PURCHASE_PLAY_CONVERSION_SQL = """
WITH m AS (SELECT game_name, user_id,
                  MAX(CASE WHEN behaviour = 'purchase' THEN 1 ELSE 0 END) AS bought,
                  MAX(CASE WHEN behaviour = 'play' THEN 1 ELSE 0 END) AS played
           FROM interaction_log
           WHERE user_id IS NOT NULL AND game_name IS NOT NULL
             AND behaviour IN ('purchase', 'play')
           GROUP BY game_name, user_id)
SELECT game_name, CAST(SUM(bought) AS BIGINT) AS buyers, CAST(SUM(played) AS BIGINT) AS players,
       CAST(SUM(bought * played) AS BIGINT) AS played_buyers,
       100.0 * SUM(bought * played) / NULLIF(SUM(bought), 0) AS conversion_pct
FROM m GROUP BY game_name
"""


def cold_start_requests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation requests by member status."""
    return quality.cold_start_requests_report(
        read_table(spark, data_dir, "recommendation_requests"), _log(spark, data_dir))


COLD_START_REQUESTS_REPORT_SQL = """
SELECT CASE WHEN r.user_id IS NULL THEN 'anonymous'
            WHEN r.user_id IN (SELECT user_id FROM interaction_log WHERE user_id IS NOT NULL)
              THEN 'known' ELSE 'cold' END AS status,
       COUNT(*) AS requests,
       CAST(SUM(CASE WHEN max_items < 1 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_size
FROM recommendation_requests r GROUP BY 1
"""


# ---------------------------------------------------------------------------------------------
# Approximate aggregates
# ---------------------------------------------------------------------------------------------

def approx_distinct_players_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players per game (HyperLogLog++)."""
    return approx.approx_distinct_players_per_game(_log(spark, data_dir))


def approx_play_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of play hours per game."""
    return approx.approx_play_hours_quantiles(_log(spark, data_dir))


def approx_heavy_hitter_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games holding at least 1% of all play rows."""
    return approx.approx_heavy_hitter_games(_log(spark, data_dir), 0.01)


# ---------------------------------------------------------------------------------------------
# Factor models: training, tuning and evaluation
# ---------------------------------------------------------------------------------------------

def _prepared(spark, data_dir):
    """Prepared play rows, written once to a run folder so later steps read them cheaply."""
    return prepare.prepare_play_training_set(_log(spark, data_dir),
                                             out_dir=run_folder(spark, "prepared"))


def _side(prepared, side):
    return prepared.where(F.col("split") == side)


def train_default_recommender(spark: SparkSession, data_dir: str, num_blocks: int = fm.NUM_BLOCKS) -> DataFrame:
    """Fit the default implicit ALS on the training play rows and save it with its dictionaries."""
    prepared, dicts = _prepared(spark, data_dir)
    train = _side(prepared, "train").where(F.col("log_hours").isNotNull())
    model = fm.fit_implicit_als(train, **_default_args(num_blocks))
    path = run_folder(spark, "model") + "/default"
    fm.save_bundle(model, dicts, path)
    saved, _ = fm.load_bundle(spark, path)
    return saved.factor_rows()


def _default_args(num_blocks):
    """The default model's settings; a large log needs more blocks (see ``model.NUM_BLOCKS``)."""
    return dict(fm.DEFAULT_PARAMS, num_blocks=num_blocks)


def purchase_feedback_model(spark: SparkSession, data_dir: str, num_blocks: int = fm.NUM_BLOCKS) -> DataFrame:
    """Fit implicit ALS on purchase rows as binary feedback (rating = purchase value)."""
    prepared, _ = prepare.prepare_play_training_set(_log(spark, data_dir),
                                                    behaviour=prepare.PURCHASE)
    train = _side(prepared, "train").where(F.col("value").isNotNull())
    model = fm.fit_implicit_als(train, **_default_args(num_blocks), rating_col="value")
    return model.factor_rows()


def tune_recommender_grid(spark: SparkSession, data_dir: str, num_blocks: int = fm.NUM_BLOCKS) -> DataFrame:
    """3-fold cross-validated grid search; saves the refitted best model. One row per config."""
    prepared, dicts = _prepared(spark, data_dir)
    train = _side(prepared, "train").where(F.col("log_hours").isNotNull())
    best, report = fm.tune_als_grid(train, fm.DEFAULT_GRID, num_folds=3,
                                    parallelism=fm.tuning_parallelism(spark), num_blocks=num_blocks)
    fm.save_bundle(best, dicts, run_folder(spark, "model") + "/tuned")
    return report


def evaluate_recommenders(spark: SparkSession, data_dir: str, num_blocks: int = fm.NUM_BLOCKS) -> DataFrame:
    """Held-out RMSE of the mean baseline, the default model and the tuned model."""
    prepared, _ = _prepared(spark, data_dir)
    train = _side(prepared, "train").where(F.col("log_hours").isNotNull())
    test = _side(prepared, "test")
    default = fm.fit_implicit_als(train, **_default_args(num_blocks))
    tuned, _ = fm.tune_als_grid(train, fm.DEFAULT_GRID, num_folds=3,
                                parallelism=fm.tuning_parallelism(spark), num_blocks=num_blocks)
    base = evaluate.mean_baseline_rmse(_side(prepared, "train"), test)
    return evaluate.compare_rmse(base, {"default": evaluate.model_rmse(default, test),
                                        "tuned": evaluate.model_rmse(tuned, test)})


def compare_feedback_modes(spark: SparkSession, data_dir: str, choose_by: str = "rmse", num_blocks: int = fm.NUM_BLOCKS) -> DataFrame:
    """Cross-validate implicit against explicit feedback by error and by ranking; saves the refitted better one."""
    prepared, dicts = _prepared(spark, data_dir)
    best, report = selection.compare_feedback_modes(_side(prepared, "train"), choose_by, num_blocks=num_blocks,
                                                    parallelism=fm.tuning_parallelism(spark))
    fm.save_bundle(best, dicts, run_folder(spark, "model") + f"/{best.params['feedback']}")
    return report


def backtest_recency_weighting(spark: SparkSession, data_dir: str, num_blocks: int = fm.NUM_BLOCKS) -> DataFrame:
    """Ranking quality on later play of models fitted to plain and to time-decayed play hours."""
    return selection.backtest_recency_weighting(_sessions(spark, data_dir), num_blocks=num_blocks)


def retrain_and_promote(spark: SparkSession, data_dir: str, num_blocks: int = fm.NUM_BLOCKS) -> DataFrame:
    """Retrain with the play rows of new export lines; the new model is served only if it ranks them better."""
    lines = read_table(spark, data_dir, "log_lines").where(src.balanced_quotes(F.col("line")))
    return promotion.retrain_and_promote(_log(spark, data_dir), src.parse_interaction_lines(lines), run_folder(spark, "serving"),
                                         **_default_args(num_blocks))


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting the mean training log hours for every labelled test row."""
    rows = prepare.split_play_rows(_log(spark, data_dir))
    return evaluate.mean_baseline_rmse(_side(rows, "train"), _side(rows, "test"))


MEAN_BASELINE_RMSE_SQL = f"""
WITH {PREPARED_PLAY_ROWS_CTE},
m AS (SELECT AVG(log_hours) AS train_mean FROM prepared WHERE split = 'train'),
t AS (SELECT SQRT(AVG(POW(log_hours - m.train_mean, 2))) AS rmse, COUNT(*) AS n
      FROM prepared, m WHERE split = 'test' AND log_hours IS NOT NULL)
SELECT m.train_mean, CASE WHEN m.train_mean IS NOT NULL AND t.n > 0 THEN t.rmse END AS rmse,
       CASE WHEN m.train_mean IS NOT NULL THEN t.n ELSE 0 END AS scored_rows
FROM m, t
"""


def cold_start_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows whose member or game has no training row."""
    prepared, _ = _prepared(spark, data_dir)
    return evaluate.cold_start_test_rows(prepared)


COLD_START_TEST_ROWS_SQL = f"""
WITH {PREPARED_PLAY_ROWS_CTE},
tu AS (SELECT DISTINCT user_idx FROM prepared WHERE split = 'train'),
tg AS (SELECT DISTINCT game_idx FROM prepared WHERE split = 'train'),
t AS (SELECT p.*, p.user_idx IN (SELECT user_idx FROM tu) AS ku,
             p.game_idx IN (SELECT game_idx FROM tg) AS kg
      FROM prepared p WHERE split = 'test')
SELECT user_id, game_name, user_idx, game_idx, log_hours,
       CASE WHEN NOT ku AND NOT kg THEN 'both' WHEN NOT ku THEN 'user' ELSE 'game' END AS reason
FROM t WHERE NOT ku OR NOT kg
"""


def popularity_fallback_for_cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular-game lists for requests from members without training rows."""
    log = _log(spark, data_dir)
    known = _side(prepare.split_play_rows(log), "train").where(F.col("user_id").isNotNull()).select("user_id")
    requests = read_table(spark, data_dir, "recommendation_requests")
    return recommend.popularity_fallback_for_cold_users(requests, known,
                                                        recommend.popular_games(log))


POPULARITY_FALLBACK_FOR_COLD_USERS_SQL = f"""
WITH {PREPARED_PLAY_ROWS_CTE},
pop AS (SELECT game_name,
               CAST(row_number() OVER (ORDER BY COALESCE(SUM(CAST(value AS DECIMAL(20, 2))), 0) DESC,
                                       game_name) AS INTEGER) AS rank
        FROM interaction_log WHERE behaviour = 'play' AND game_name IS NOT NULL GROUP BY game_name),
cold AS (SELECT request_id, user_id, COALESCE(max_items, 10) AS n FROM recommendation_requests r
         WHERE user_id IS NOT NULL AND COALESCE(max_items, 10) >= 1
           AND user_id NOT IN (SELECT user_id FROM prepared
                               WHERE split = 'train' AND user_id IS NOT NULL))
SELECT c.request_id, c.user_id, p.rank, p.game_name FROM cold c JOIN pop p ON p.rank <= c.n
"""


def hybrid_content_scores(spark: SparkSession, data_dir: str, num_blocks: int = fm.NUM_BLOCKS) -> DataFrame:
    """Top-10 catalogue games per member blending ALS scores with genre similarity."""
    log = _log(spark, data_dir)
    catalog = read_table(spark, data_dir, "game_catalog")
    prepared, dicts = _prepared(spark, data_dir)
    train = _side(prepared, "train").where(F.col("log_hours").isNotNull())
    model = fm.fit_implicit_als(train, **_default_args(num_blocks))
    profiles = content.user_genre_profiles(log, catalog)
    return content.hybrid_content_scores(model, dicts.users.labels("user_idx", "user_id"),
                                         dicts.games.labels("game_idx", "game_name"),
                                         profiles, catalog, 10)


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and genre: play hours and share of the member's hours."""
    return content.user_genre_profiles(_log(spark, data_dir),
                                       read_table(spark, data_dir, "game_catalog"))


USER_GENRE_PROFILES_SQL = """
WITH g AS (SELECT game_name, arg_min(genres, game_id) AS genres FROM game_catalog GROUP BY game_name),
m AS (SELECT l.user_id, CAST(l.value AS DOUBLE) AS v, g.genres FROM interaction_log l
      JOIN g ON l.game_name = g.game_name
      WHERE l.behaviour = 'play' AND l.user_id IS NOT NULL AND l.value > 0),
tot AS (SELECT user_id, SUM(v) AS total FROM m GROUP BY user_id),
pg AS (SELECT user_id, genre, SUM(v) AS hours
       FROM (SELECT user_id, v, unnest(list_distinct(genres)) AS genre FROM m)
       WHERE genre IS NOT NULL GROUP BY user_id, genre)
SELECT pg.user_id, pg.genre, pg.hours, pg.hours / tot.total AS share
FROM pg JOIN tot ON pg.user_id = tot.user_id WHERE pg.hours > 0
"""


# ---------------------------------------------------------------------------------------------
# Session telemetry
# ---------------------------------------------------------------------------------------------

def _sessions(spark, data_dir):
    return read_table(spark, data_dir, "play_sessions")


CURRENT_SESSIONS_CTE = """
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) AS rn
                       FROM play_sessions) WHERE rn = 1)
"""


def sessions_to_play_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play rows of hours per (member, game) from the current session telemetry."""
    play, left_out = sessions.sessions_to_play_hours(
        _sessions(spark, data_dir), read_table(spark, data_dir, "game_catalog"))
    left_out.write.parquet(run_folder(spark, "sessions") + "/unknown_game_sessions")
    return play


SESSIONS_TO_PLAY_HOURS_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}
SELECT c.user_id, c.game_id, g.game_name, 'play' AS behaviour,
       CAST(SUM(c.minutes_played) / 60.0 AS FLOAT) AS value
FROM cur c JOIN game_catalog g ON c.game_id = g.game_id
WHERE c.minutes_played IS NOT NULL
GROUP BY c.user_id, c.game_id, g.game_name
"""


def late_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions first delivered more than a day after they ended."""
    return sessions.late_session_audit(_sessions(spark, data_dir), 24.0)


LATE_SESSION_AUDIT_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY received_at) AS rn
                          FROM play_sessions) WHERE rn = 1),
e AS (SELECT *, started_at + to_minutes(CAST(COALESCE(minutes_played, 0) AS BIGINT)) AS ended FROM f)
SELECT session_id, user_id, game_id, started_at, received_at AS first_received_at,
       date_diff('microsecond', ended, received_at) / 3600000000.0 AS delay_hours
FROM e WHERE date_diff('microsecond', ended, received_at) / 3600000000.0 > 24
"""


def member_history_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, what the store knew of the member's play at that moment."""
    return history.member_history_at_requests(read_table(spark, data_dir, "recommendation_requests"), _sessions(spark, data_dir))


MEMBER_HISTORY_AT_REQUEST_SQL = """
WITH q AS (SELECT request_id, user_id, requested_at FROM recommendation_requests WHERE user_id IS NOT NULL),
k AS (SELECT q.request_id, q.user_id AS asked_by, s.*,
             row_number() OVER (PARTITION BY q.request_id, s.session_id ORDER BY s.received_at DESC) AS rn
      FROM q JOIN (SELECT DISTINCT * FROM play_sessions
                   WHERE session_id IN (SELECT session_id FROM play_sessions WHERE user_id IN (SELECT user_id FROM q))) s
           ON s.received_at <= q.requested_at),
h AS (SELECT request_id, COUNT(*) AS sessions, COUNT(DISTINCT game_id) AS games, SUM(minutes_played) AS minutes,
             arg_max(game_id, (started_at, session_id)) AS last_game_id, MAX(started_at) AS last_started_at
      FROM k WHERE rn = 1 AND user_id = asked_by GROUP BY request_id)
SELECT q.request_id, q.user_id, COALESCE(h.sessions, 0) AS sessions, COALESCE(h.games, 0) AS games,
       CAST(COALESCE(h.minutes, 0) AS BIGINT) AS minutes, h.last_game_id, h.last_started_at
FROM q LEFT JOIN h ON q.request_id = h.request_id
"""


def time_decayed_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (member, game): play hours decayed with a 30-day half-life."""
    return sessions.time_decayed_preferences(_sessions(spark, data_dir), 30.0)


TIME_DECAYED_PREFERENCES_SQL = f"""
WITH {CURRENT_SESSIONS_CTE},
t AS (SELECT MAX(started_at) AS t0 FROM play_sessions)
SELECT user_id, game_id,
       SUM(minutes_played / 60.0 * POW(0.5, date_diff('microsecond', started_at, t0) / 86400000000.0 / 30.0))
         AS decayed_hours,
       COUNT(*) AS sessions, SUM(minutes_played / 60.0) AS hours
FROM cur, t WHERE minutes_played IS NOT NULL GROUP BY user_id, game_id
"""


# ---------------------------------------------------------------------------------------------
# Exploratory profile in one table
# ---------------------------------------------------------------------------------------------

def explore_interaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory profile as one long table (section, item, metric, value)."""
    return profile.explore(_log(spark, data_dir))


def recommend_with_default_model(spark: SparkSession, data_dir: str, num_blocks: int = fm.NUM_BLOCKS) -> DataFrame:
    """Log -> prepared play rows -> default implicit ALS -> decoded top-10 games per member."""
    prepared, dicts = _prepared(spark, data_dir)
    train = _side(prepared, "train").where(F.col("log_hours").isNotNull())
    model = fm.fit_implicit_als(train, **_default_args(num_blocks))
    return recommend.publish_user_recommendations(model, dicts, k=10)


# ---------------------------------------------------------------------------------------------
# Streaming jobs, run over a table read as a stream until everything available has arrived
# ---------------------------------------------------------------------------------------------

def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a file stream (the path may be a file or a folder)."""
    schema = read_table(spark, data_dir, name).schema
    return spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def _await(queries):
    for q in (queries if isinstance(queries, list) else [queries]):
        q.awaitTermination()


def upsert_session_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream telemetry into the current-state session table; returns the table."""
    base = run_folder(spark, "session-table")
    _await(stream_sessions.upsert_session_corrections(
        stream_table(spark, data_dir, "play_sessions"), f"{base}/table", f"{base}/checkpoint"))
    schema = read_table(spark, data_dir, "play_sessions").schema
    return stream_sessions.current_session_table(spark, f"{base}/table", schema)


UPSERT_SESSION_CORRECTIONS_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}
SELECT session_id, user_id, game_id, started_at, minutes_played, platform, received_at FROM cur
"""


def compact_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream telemetry into the session table and compact it; returns the table as readers see it."""
    base = run_folder(spark, "session-table")
    stream = stream_table(spark, data_dir, "play_sessions")
    _await(stream_sessions.upsert_session_corrections(stream, f"{base}/table", f"{base}/checkpoint"))
    table = SessionTable(spark, f"{base}/table", stream.schema)
    table.compact()
    return table.read()


COMPACT_SESSION_TABLE_SQL = UPSERT_SESSION_CORRECTIONS_SQL


def stream_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream telemetry into per-(member, game) session totals; returns the current totals."""
    base = run_folder(spark, "session-totals")
    _await(stream_sessions.stream_session_totals(
        stream_table(spark, data_dir, "play_sessions"), f"{base}/sessions", f"{base}/checkpoint"))
    schema = read_table(spark, data_dir, "play_sessions").schema
    return stream_sessions.session_totals(spark, f"{base}/sessions", schema)


STREAM_SESSION_TOTALS_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}
SELECT user_id, game_id, COUNT(*) AS sessions,
       CAST(SUM(CASE WHEN minutes_played IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS open_sessions,
       CAST(COALESCE(SUM(minutes_played), 0) AS BIGINT) AS minutes
FROM cur GROUP BY user_id, game_id
"""


def active_players_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream telemetry into daily player summaries; returns active players per day and over 30 days."""
    base = run_folder(spark, "active-players")
    _await(activity.stream_player_summaries(stream_table(spark, data_dir, "play_sessions"), f"{base}/summaries", f"{base}/checkpoint"))
    return activity.stored_active_players(spark, f"{base}/summaries")


def stream_daily_game_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream telemetry into daily minutes per game, accepting rows up to 35 days late."""
    base = run_folder(spark, "daily-minutes")
    _await(stream_sessions.stream_daily_game_minutes(
        stream_table(spark, data_dir, "play_sessions"), f"{base}/daily", f"{base}/checkpoint",
        max_delay_days=35))
    return stream_sessions.daily_game_minutes(spark, f"{base}/daily")


STREAM_DAILY_GAME_MINUTES_SQL = """
WITH ok AS (SELECT * FROM play_sessions
            WHERE date_diff('microsecond', started_at, received_at) <= 35 * 86400000000),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) AS rn
                       FROM ok) WHERE rn = 1)
SELECT CAST(started_at AS DATE) AS day, game_id, COUNT(*) AS sessions,
       CAST(COALESCE(SUM(minutes_played), 0) AS BIGINT) AS minutes
FROM cur GROUP BY 1, 2
"""


def stream_behaviour_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the interaction log into the behaviour breakdown; returns the final breakdown."""
    base = run_folder(spark, "behaviour-stream")
    _await(stream_log.stream_behaviour_breakdown(
        stream_table(spark, data_dir, "interaction_log"), f"{base}/out", f"{base}/checkpoint"))
    return stream_log.behaviour_breakdown_table(spark, f"{base}/out")


STREAM_BEHAVIOUR_BREAKDOWN_SQL = BEHAVIOUR_BREAKDOWN_SQL


def incremental_interaction_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream export lines into the interaction table exactly once; returns the table."""
    base = run_folder(spark, "interaction-append")
    table = f"{base}/interaction_table"
    _await(stream_log.incremental_interaction_append(
        stream_table(spark, data_dir, "log_lines"), table, f"{base}/checkpoint"))
    return spark.read.parquet(table).select("line_no", "user_id", "game_name", "behaviour", "value")


# ---------------------------------------------------------------------------------------------
# The whole batch job
# ---------------------------------------------------------------------------------------------

def run_recommender_end_to_end(spark: SparkSession, data_dir: str, num_blocks: int = fm.NUM_BLOCKS) -> DataFrame:
    """Export lines -> table -> profile -> prepare -> fit and tune -> evaluate -> lists -> diagnose."""
    return batch_job.run_recommender(spark, read_table(spark, data_dir, "log_lines"),
                                     run_folder(spark, "batch"), num_blocks=num_blocks)


def resume_recommender_run(spark: SparkSession, data_dir: str, num_blocks: int = fm.NUM_BLOCKS) -> DataFrame:
    """Interrupt a batch run after tuning, then restart it: finished stages are skipped."""
    lines = read_table(spark, data_dir, "log_lines")
    run_dir = run_folder(spark, "batch")
    batch_job.run_recommender(spark, lines, run_dir, stop_after="tune", num_blocks=num_blocks)
    return batch_job.run_recommender(spark, lines, run_dir, num_blocks=num_blocks)
