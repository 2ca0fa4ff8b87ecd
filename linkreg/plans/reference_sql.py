"""Reference SQL (DuckDB dialect) for the table-directory jobs, used as independent checks.

Each statement reads the input tables as views named ``catalog_lines``,
``model_checkpoints`` and ``train_runs`` and states what a job returns in plain SQL,
with its default parameters written in. ``BASE`` defines the shared derived tables:
``catalog`` (typed records), ``filled``, ``node_rec`` (current record per key), ``nodes``,
``edges`` and ``clean_ckpt`` (valid checkpoint rows).
"""

from __future__ import annotations

BASE = r"""
WITH lines_clean AS (
  SELECT DISTINCT file, line_no, regexp_replace(value, '\r$', '') AS text FROM catalog_lines
), tagged AS (
  SELECT *, max(CASE WHEN starts_with(text, 'Id:') THEN line_no END)
              OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec_line
  FROM lines_clean
), rec_raw AS (
  SELECT file, rec_line,
    CAST(regexp_extract(file, '(^|/)fold(\d+)/', 2) AS INTEGER) AS fold,
    first(TRY_CAST(regexp_extract(text, '^Id:\s*(\d+)', 1) AS BIGINT) ORDER BY line_no) FILTER (WHERE line_no = rec_line) AS record_id,
    first(NULLIF(regexp_extract(substr(text, 6), '(\S+)\s*$', 1), '') ORDER BY line_no) FILTER (WHERE starts_with(text, 'ASIN:')) AS product_id,
    first(NULLIF(trim(substr(text, 10)), '') ORDER BY line_no) FILTER (WHERE starts_with(text, '  title: ')) AS title_raw,
    first(NULLIF(trim(substr(text, 10)), '') ORDER BY line_no) FILTER (WHERE starts_with(text, '  group: ')) AS group_raw,
    count(*) FILTER (WHERE starts_with(text, '  salesrank:')) > 0 AS has_rank,
    first(TRY_CAST(trim(substr(text, 13)) AS BIGINT) ORDER BY line_no) FILTER (WHERE starts_with(text, '  salesrank:')) AS rank_raw,
    count(*) FILTER (WHERE starts_with(text, '  similar: ')) > 0 AS has_similar,
    first(regexp_extract_all(substr(text, 12), '\S+') ORDER BY line_no) FILTER (WHERE starts_with(text, '  similar: ')) AS sim_tokens,
    count(*) FILTER (WHERE starts_with(text, '  reviews: ')) > 0 AS has_reviews,
    first(TRY_CAST(regexp_extract(text, '(\S+)\s*$', 1) AS DOUBLE) ORDER BY line_no) FILTER (WHERE starts_with(text, '  reviews: ')) AS rating_raw,
    count(*) FILTER (WHERE trim(text) = 'discontinued product') > 0 AS discontinued
  FROM tagged WHERE rec_line IS NOT NULL
  GROUP BY file, rec_line
), catalog AS (
  SELECT record_id, product_id,
    CASE WHEN NOT discontinued THEN title_raw END AS title,
    CASE WHEN NOT discontinued THEN group_raw END AS product_group,
    CASE WHEN NOT discontinued THEN rank_raw END AS sales_rank,
    CASE WHEN NOT discontinued THEN coalesce(sim_tokens[2:], []::VARCHAR[]) END AS similar_ids,
    CASE WHEN NOT discontinued THEN rating_raw END AS avg_rating,
    discontinued, fold,
    CASE WHEN NOT discontinued THEN NULLIF(concat_ws('; ',
      CASE WHEN product_id IS NULL THEN 'missing product_id' END,
      CASE WHEN group_raw IS NULL THEN 'missing group' END,
      CASE WHEN NOT has_rank THEN 'missing salesrank' WHEN rank_raw IS NULL THEN 'bad salesrank' END,
      CASE WHEN NOT has_similar THEN 'missing similar' END,
      CASE WHEN NOT has_reviews THEN 'missing reviews' END), '') END AS parse_error,
    has_similar, TRY_CAST(sim_tokens[1] AS INTEGER) AS declared, file, rec_line
  FROM rec_raw
), filled AS (
  SELECT record_id, product_id, title,
    CASE WHEN discontinued THEN 'None' ELSE product_group END AS product_group,
    CASE WHEN discontinued THEN 0 ELSE sales_rank END AS sales_rank,
    CASE WHEN discontinued THEN []::VARCHAR[] ELSE similar_ids END AS similar_ids,
    CASE WHEN discontinued THEN 0.0 ELSE avg_rating END AS avg_rating,
    discontinued, fold, parse_error
  FROM catalog
), slotted AS (
  SELECT *, CASE
      WHEN contains(w, 'Book') THEN 10 WHEN contains(w, 'CE') THEN 9 WHEN contains(w, 'DVD') THEN 8
      WHEN contains(w, 'Games') THEN 7 WHEN contains(w, 'Music') THEN 6 WHEN contains(w, 'None') THEN 5
      WHEN contains(w, 'Product') THEN 4 WHEN contains(w, 'Sports') THEN 3 WHEN contains(w, 'Software') THEN 2
      WHEN contains(w, 'Toy') THEN 1 WHEN contains(w, 'Video') THEN 0 END AS slot
  FROM (SELECT *, string_split(product_group, ' ')[-1] AS w FROM filled)
), node_rec AS (
  SELECT * FROM slotted WHERE parse_error IS NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY record_id DESC) = 1
), nodes AS (
  SELECT product_id AS id,
    list_transform(range(11), lambda k: CASE WHEN k = slot THEN 5.0 ELSE 0.0 END) || [avg_rating] AS features,
    sales_rank / 100000.0 AS label, fold
  FROM node_rec
), edges AS (
  SELECT product_id AS src, unnest(similar_ids) AS dst FROM node_rec
), clean_ckpt AS (
  SELECT * FROM model_checkpoints WHERE len(beta) = 12 AND list_count(beta) = 12
)
"""


def _slots(template: str) -> str:
    """A 12-entry list literal, one expression per slot; ``{k}`` is the 1-based slot index."""
    return "[" + ", ".join(template.format(k=k) for k in range(1, 13)) + "]"


def _model(run: str, iteration: int) -> str:
    return (
        f"(SELECT product_id AS id, arg_max(beta, written_at) AS beta FROM clean_ckpt "
        f"WHERE run_id = '{run}' AND iteration = {iteration} GROUP BY product_id)"
    )


DOT = "list_sum(list_transform(range(12), lambda k: m.beta[k + 1] * n.features[k + 1]))"

PARSE_CATALOG_SQL = BASE + """
SELECT record_id, product_id, title, product_group, sales_rank, similar_ids, avg_rating, discontinued, fold, parse_error
FROM catalog"""

READ_FOLDS_SQL = BASE + r"""
SELECT CAST(regexp_extract(file, '(^|/)fold(\d+)/', 2) AS INTEGER) AS fold,
       regexp_replace(string_agg(text, chr(10) ORDER BY line_no), '\n+$', '') AS block
FROM tagged WHERE rec_line IS NOT NULL GROUP BY file, rec_line"""

INDEX_FIELD_LINES_SQL = BASE + r"""
SELECT CAST(regexp_extract(file, '(^|/)fold(\d+)/', 2) AS INTEGER) AS fold,
       row_number() OVER (PARTITION BY regexp_extract(file, '(^|/)fold(\d+)/', 2) ORDER BY file, line_no) - 1 AS idx,
       text AS line
FROM lines_clean WHERE starts_with(text, '  salesrank: ')"""

EXTRACT_SQL = {
    "extract_product_id": BASE + "SELECT record_id, product_id FROM catalog",
    "extract_sales_rank": BASE + "SELECT record_id, sales_rank FROM catalog",
    "extract_similar": BASE + "SELECT record_id, similar_ids FROM catalog",
    "extract_group": BASE + "SELECT record_id, product_group FROM catalog",
    "extract_avg_rating": BASE + "SELECT record_id, avg_rating FROM catalog",
    "extract_id_title": BASE + "SELECT record_id, title FROM catalog",
}

FILL_DISCONTINUED_SQL = BASE + "SELECT * FROM filled"

ENCODE_GROUP_SQL = BASE + """
SELECT record_id, list_transform(range(11), lambda k: CASE WHEN k = slot THEN 5.0 ELSE 0.0 END) AS group_vec FROM slotted"""

BUILD_NODES_SQL = BASE + "SELECT id, features, label, fold FROM nodes"

BUILD_EDGES_SQL = BASE + "SELECT src, dst FROM edges"

CATALOG_INGEST_SQL = BASE + """
SELECT record_id, product_id, title, product_group, sales_rank, similar_ids, avg_rating, discontinued, fold
FROM catalog WHERE parse_error IS NULL"""

QUARANTINE_SQL = BASE + r"""
SELECT c.record_id, c.fold, c.product_id, c.parse_error,
       (SELECT regexp_replace(string_agg(t.text, chr(10) ORDER BY t.line_no), '\n+$', '')
        FROM tagged t WHERE t.file = c.file AND t.rec_line = c.rec_line) AS block
FROM catalog c WHERE c.parse_error IS NOT NULL"""

QUALITY_REPORT_SQL = BASE + """
SELECT c.fold, count(*) AS n_records,
  count(*) FILTER (WHERE c.parse_error IS NOT NULL) AS n_parse_error,
  count(*) FILTER (WHERE c.discontinued) AS n_discontinued,
  count(*) FILTER (WHERE NOT c.discontinued AND c.sales_rank <= 0) AS n_nonpositive_rank,
  count(*) FILTER (WHERE NOT c.discontinued AND c.product_group IS NOT NULL AND s.slot IS NULL) AS n_unknown_group,
  count(*) FILTER (WHERE c.has_similar AND c.declared IS DISTINCT FROM len(c.similar_ids)) AS n_count_mismatch,
  count(*) FILTER (WHERE list_contains(c.similar_ids, c.product_id)) AS n_self_link,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM catalog o WHERE o.product_id = c.product_id AND o.record_id > c.record_id)) AS n_superseded
FROM catalog c LEFT JOIN slotted s USING (record_id)
GROUP BY c.fold"""

CATALOG_UPSERT_SQL = BASE + """
SELECT product_id, record_id, product_group, sales_rank, similar_ids, avg_rating, discontinued, fold
FROM catalog WHERE parse_error IS NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY record_id DESC) = 1"""

DUPLICATE_KEYS_SQL = BASE + """
SELECT product_id, count(*) AS n_records, list(record_id ORDER BY record_id) AS record_ids,
       list(sales_rank ORDER BY record_id) AS ranks
FROM catalog WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2"""

COUNT_MISMATCH_SQL = BASE + """
SELECT record_id, product_id, declared, CAST(len(coalesce(similar_ids, sim)) AS INTEGER) AS actual
FROM (SELECT c.*, r.sim_tokens[2:] AS sim FROM catalog c JOIN rec_raw r USING (file, rec_line))
WHERE has_similar AND declared IS DISTINCT FROM CAST(len(coalesce(similar_ids, sim)) AS INTEGER)"""

SELF_LINKS_SQL = BASE + """
SELECT record_id, product_id, CAST(len(list_filter(similar_ids, lambda x: x = product_id)) AS INTEGER) AS n_self
FROM catalog WHERE len(list_filter(similar_ids, lambda x: x = product_id)) > 0"""

GROUP_COUNTS_SQL = BASE + """
SELECT product_group, count(*) AS n_records, any_value(slot) AS slot FROM slotted GROUP BY product_group"""

RANK_SUMMARY_SQL = BASE + """
SELECT product_group, count(*) AS n, min(sales_rank) AS min_rank, max(sales_rank) AS max_rank,
       avg(sales_rank) AS mean_rank, quantile_disc(sales_rank, 0.5) AS median_rank
FROM node_rec WHERE NOT discontinued GROUP BY product_group"""

FOLD_BALANCE_SQL = BASE + """
SELECT c.fold, c.n_records, c.n_discontinued, c.n_parse_error, coalesce(n.n_nodes, 0) AS n_nodes, n.mean_label
FROM (SELECT fold, count(*) AS n_records, count(*) FILTER (WHERE discontinued) AS n_discontinued,
             count(parse_error) AS n_parse_error FROM catalog GROUP BY fold) c
LEFT JOIN (SELECT fold, count(*) AS n_nodes, avg(label) AS mean_label FROM nodes GROUP BY fold) n USING (fold)"""

LINK_DEGREE_SQL = BASE + """
SELECT id, (SELECT count(*) FROM edges WHERE src = id) AS out_degree,
       (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
       id IN (SELECT id FROM nodes) AS has_node
FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM nodes)"""

DANGLING_SQL = BASE + """
SELECT src, dst, count(*) AS n FROM edges
WHERE dst NOT IN (SELECT product_id FROM catalog WHERE product_id IS NOT NULL) GROUP BY src, dst"""

RECIPROCAL_SQL = BASE + """
, pairs AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst
            AND src IN (SELECT id FROM nodes) AND dst IN (SELECT id FROM nodes))
SELECT count(*) AS n_pairs,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pairs b WHERE b.src = a.dst AND b.dst = a.src)) AS n_reciprocated,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pairs b WHERE b.src = a.dst AND b.dst = a.src)) / count(*) END AS share
FROM pairs a"""

TOP_LINKED_SQL = BASE + """
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, product_id) AS INTEGER) AS position, product_id, in_degree
FROM (SELECT dst AS product_id, count(*) AS in_degree FROM edges GROUP BY dst)
ORDER BY in_degree DESC, product_id LIMIT 20"""

DEDUPE_SQL = BASE + """
SELECT run_id, iteration, product_id, arg_max(beta, written_at) AS beta, max(written_at) AS written_at, count(*) AS n_copies
FROM clean_ckpt GROUP BY run_id, iteration, product_id"""

VECTOR_VALIDATION_SQL = """
SELECT run_id, iteration, product_id, CAST(len(beta) AS INTEGER) AS n_entries,
       CASE WHEN len(beta) <> 12 THEN 'length' ELSE 'value' END AS reason
FROM model_checkpoints
WHERE len(beta) <> 12 OR list_count(beta) <> len(beta) OR list_bool_or(list_transform(beta, lambda x: isnan(x) OR isinf(x)))"""

LOAD_MODEL_SQL = BASE + "SELECT * FROM " + _model("run-0002", 5)

LATEST_COMPLETE_SQL = BASE + """
, v AS (SELECT r.run_id, n.id FROM train_runs r JOIN nodes n ON n.fold <> r.held_out_fold),
have AS (SELECT c.run_id, c.iteration, count(DISTINCT c.product_id) AS k FROM clean_ckpt c
         JOIN v ON v.run_id = c.run_id AND v.id = c.product_id GROUP BY c.run_id, c.iteration),
complete AS (SELECT h.run_id, max(h.iteration) AS latest FROM have h
             JOIN (SELECT run_id, count(*) AS vs FROM v GROUP BY run_id) s USING (run_id)
             WHERE h.k = s.vs GROUP BY h.run_id)
SELECT r.run_id, CAST(c.latest AS INTEGER) AS latest_iteration,
  (SELECT count(DISTINCT iteration) FROM model_checkpoints m WHERE m.run_id = r.run_id) AS n_iterations,
  coalesce((SELECT bool_or(m.iteration > coalesce(c.latest, -2147483648)) FROM model_checkpoints m WHERE m.run_id = r.run_id), false) AS partial_after
FROM train_runs r LEFT JOIN complete c USING (run_id)"""

ORPHANS_SQL = BASE + """
SELECT run_id, product_id, count(*) AS n_rows FROM model_checkpoints
WHERE product_id NOT IN (SELECT id FROM nodes) GROUP BY run_id, product_id"""

DRIFT_SQL = BASE + """
, d AS (SELECT run_id, iteration, product_id, arg_max(beta, written_at) AS beta FROM clean_ckpt GROUP BY ALL),
its AS (SELECT run_id, iteration, lag(iteration) OVER (PARTITION BY run_id ORDER BY iteration) AS prev
        FROM (SELECT DISTINCT run_id, iteration FROM d))
SELECT a.run_id, a.product_id, a.iteration, its.prev AS prev_iteration,
       sqrt(list_sum(list_transform(range(12), lambda k: (a.beta[k + 1] - b.beta[k + 1]) ^ 2))) AS drift
FROM d a JOIN its USING (run_id, iteration)
JOIN d b ON b.run_id = a.run_id AND b.product_id = a.product_id AND b.iteration = its.prev"""

SLOT_SUMMARY_SQL = BASE + """
, d AS (SELECT run_id, iteration, product_id, arg_max(beta, written_at) AS beta FROM clean_ckpt GROUP BY ALL)
SELECT run_id, iteration, CAST(slot AS INTEGER) AS slot, count(*) AS n, avg(beta[slot + 1]) AS mean,
       min(beta[slot + 1]) AS min_value, max(beta[slot + 1]) AS max_value,
       count(*) FILTER (WHERE beta[slot + 1] <> 0) AS n_nonzero
FROM d, range(12) t(slot) GROUP BY run_id, iteration, slot"""

RUN_STATUS_SQL = """
SELECT r.run_id, r.status, r.max_iter, max(m.iteration) AS last_iteration, count(m.run_id) AS n_rows,
       min(m.written_at) AS first_write, max(m.written_at) AS last_write,
       epoch_us(max(m.written_at)) / 1e6 - epoch_us(r.started_at) / 1e6 AS runtime_s
FROM train_runs r LEFT JOIN model_checkpoints m USING (run_id)
GROUP BY r.run_id, r.status, r.max_iter, r.started_at"""

LATE_ROWS_SQL = """
WITH med AS (SELECT run_id, iteration, quantile_disc(written_at, 0.5) AS m FROM model_checkpoints GROUP BY ALL)
SELECT c.run_id, c.iteration, c.product_id, c.written_at, (epoch_us(c.written_at) - epoch_us(med.m)) / 1e6 AS delay_s
FROM model_checkpoints c JOIN med USING (run_id, iteration)
WHERE (epoch_us(c.written_at) - epoch_us(med.m)) / 1e6 > 300"""

PREDICT_SQL = BASE + f"""
SELECT n.id, n.label, {DOT} AS prediction, n.label - {DOT} AS residual
FROM nodes n JOIN {_model("run-0001", 20)} m USING (id)"""

NEIGHBOR_MEAN_SQL = BASE + f"""
, m AS {_model("run-0001", 20)}
SELECT e.src AS id, {_slots("avg(m.beta[{k}])")} AS beta, count(*) AS n_neighbors
FROM edges e JOIN m ON m.id = e.dst
WHERE e.src IN (SELECT id FROM nodes WHERE fold = (SELECT held_out_fold FROM train_runs WHERE run_id = 'run-0001'))
GROUP BY e.src"""

SPLIT_FOLDS_SQL = BASE + "SELECT id, fold, CASE WHEN fold = 0 THEN 'test' ELSE 'train' END AS side FROM nodes"

NEIGHBOR_COVERAGE_SQL = BASE + """
SELECT n.fold, count(*) AS n_test,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM edges e JOIN nodes d ON d.id = e.dst WHERE e.src = n.id AND d.fold <> n.fold)) AS n_scored,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = n.id)) AS n_no_links,
  count(*) - count(*) FILTER (WHERE EXISTS (SELECT 1 FROM edges e JOIN nodes d ON d.id = e.dst WHERE e.src = n.id AND d.fold <> n.fold)) AS n_unscored
FROM nodes n GROUP BY n.fold"""

SCORE_ALL_SQL = BASE + f"""
, m AS {_model("run-0001", 20)},
nb AS (SELECT e.src AS id, {_slots("avg(m.beta[{k}])")} AS beta
       FROM edges e JOIN m ON m.id = e.dst WHERE e.src NOT IN (SELECT id FROM m) GROUP BY e.src)
SELECT n.id, n.label,
  CASE WHEN o.id IS NOT NULL THEN list_sum(list_transform(range(12), lambda k: o.beta[k + 1] * n.features[k + 1]))
       WHEN nb.id IS NOT NULL THEN list_sum(list_transform(range(12), lambda k: nb.beta[k + 1] * n.features[k + 1])) END AS prediction,
  CASE WHEN o.id IS NOT NULL THEN 'own' WHEN nb.id IS NOT NULL THEN 'neighbors' ELSE 'none' END AS source
FROM nodes n LEFT JOIN m o ON o.id = n.id LEFT JOIN nb ON nb.id = n.id"""

COLD_START_SQL = BASE + f"""
, m AS {_model("run-0001", 20)}
SELECT n.id, list_sum(list_transform(range(12), lambda k: nb.beta[k + 1] * n.features[k + 1])) AS prediction, nb.n_neighbors
FROM nodes n
JOIN (SELECT e.src AS id, {_slots("avg(m.beta[{k}])")} AS beta, count(*) AS n_neighbors
      FROM edges e JOIN m ON m.id = e.dst GROUP BY e.src) nb USING (id)
WHERE n.id NOT IN (SELECT id FROM m)"""

CHECKPOINT_MONITOR_SQL = """
SELECT run_id, iteration, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
       min(written_at) AS first_write, max(written_at) AS last_write
FROM model_checkpoints GROUP BY run_id, iteration"""

STREAM_QUERIES = {
    "catalog_stream_ingest": PARSE_CATALOG_SQL,
    "cold_start_scoring_stream": COLD_START_SQL,
    "checkpoint_stream_monitor": CHECKPOINT_MONITOR_SQL,
}

_RUN2_V = """
, run AS (SELECT * FROM train_runs WHERE run_id = 'run-0002'),
m AS {model},
v AS (SELECT n.id, n.features, n.label, m.beta FROM nodes n JOIN m USING (id) WHERE n.fold <> (SELECT held_out_fold FROM run)),
ev AS (SELECT e.src, e.dst, a.beta AS bs, b.beta AS bd FROM edges e JOIN v a ON a.id = e.src JOIN v b ON b.id = e.dst)
""".format(model=_model("run-0002", 5))

OBJECTIVE_SQL = BASE + _RUN2_V + """
, parts AS (
  SELECT coalesce((SELECT sum((label - list_sum(list_transform(range(12), lambda k: beta[k + 1] * features[k + 1]))) ^ 2) FROM v), 0) AS loss,
         (SELECT mu FROM run) * coalesce((SELECT sum(list_sum(list_transform(beta, lambda x: x * x))) FROM v), 0) AS ridge,
         (SELECT lam FROM run) * coalesce((SELECT sum(list_sum(list_transform(range(12), lambda k: (bs[k + 1] - bd[k + 1]) ^ 2))) FROM ev), 0) AS network)
SELECT loss, ridge, network, loss + ridge + network AS objective FROM parts"""

_LINK_SUMS = (
    ", lo AS (SELECT src AS id, count(*) AS n, " + _slots("sum(bs[{k}] - bd[{k}])") + " AS d FROM ev GROUP BY src),\n"
    "li AS (SELECT dst AS id, count(*) AS n, " + _slots("sum(bd[{k}] - bs[{k}])") + " AS d FROM ev GROUP BY dst)\n"
)

_GRAD_PARTS = _LINK_SUMS + """,
g AS (
  SELECT v.id, v.beta, run.gain, run.power,
    list_transform(range(12), lambda k: -2 * (v.label - list_sum(list_transform(range(12), lambda j: v.beta[j + 1] * v.features[j + 1]))) * v.features[k + 1]) AS loss_grad,
    list_transform(v.beta, lambda x: 2 * run.mu * x) AS ridge_grad,
    CASE WHEN run.mode = 'exact'
      THEN list_transform(range(12), lambda k: 2 * run.lam * (coalesce(lo.d[k + 1], 0) + coalesce(li.d[k + 1], 0)))
      ELSE list_transform(range(12), lambda k: 4 * run.lam * coalesce(lo.d[k + 1], 0)) END AS network_grad
  FROM v CROSS JOIN run LEFT JOIN lo USING (id) LEFT JOIN li USING (id))
"""

GRADIENT_SQL = BASE + _RUN2_V + _GRAD_PARTS + """
SELECT id, loss_grad, ridge_grad, network_grad,
       list_transform(range(12), lambda k: loss_grad[k + 1] + ridge_grad[k + 1] + network_grad[k + 1]) AS grad
FROM g"""

DESCENT_STEP_SQL = BASE + _RUN2_V + _GRAD_PARTS + """
SELECT id, list_transform(range(12), lambda k: beta[k + 1] - gain / pow(6, power)
       * (loss_grad[k + 1] + ridge_grad[k + 1] + network_grad[k + 1])) AS beta
FROM g"""

GRADIENT_GAP_SQL = BASE + _RUN2_V + _LINK_SUMS + """
SELECT v.id,
  sqrt(list_sum(list_transform(range(12), lambda k: (4 * run.lam * coalesce(lo.d[k + 1], 0)
     - 2 * run.lam * (coalesce(lo.d[k + 1], 0) + coalesce(li.d[k + 1], 0))) ^ 2))) AS gap,
  coalesce(lo.n, 0) AS n_out, coalesce(li.n, 0) AS n_in
FROM v CROSS JOIN run LEFT JOIN lo USING (id) LEFT JOIN li USING (id)"""

NEIGHBOR_DIFFERENCE_SQL = BASE + f"""
, m AS {_model("run-0002", 5)}
SELECT e.src AS id, {_slots("sum(a.beta[{k}] - b.beta[{k}])")} AS diff
FROM edges e JOIN m a ON a.id = e.src JOIN m b ON b.id = e.dst GROUP BY e.src"""

_HOLDOUT = """
, run AS (SELECT * FROM train_runs WHERE run_id = 'run-0001'),
v AS (SELECT r.run_id, n.id FROM run r JOIN nodes n ON n.fold <> r.held_out_fold),
have AS (SELECT c.iteration, count(DISTINCT c.product_id) AS k FROM clean_ckpt c
         JOIN v ON v.run_id = c.run_id AND v.id = c.product_id GROUP BY c.iteration),
latest AS (SELECT max(iteration) AS it FROM have WHERE k = (SELECT count(*) FROM v)),
m AS (SELECT product_id AS id, arg_max(beta, written_at) AS beta FROM clean_ckpt
      WHERE run_id = 'run-0001' AND iteration = (SELECT it FROM latest)
        AND product_id IN (SELECT id FROM nodes WHERE fold <> (SELECT held_out_fold FROM run)) GROUP BY product_id),
nb AS (SELECT e.src AS id, """ + _slots("avg(m.beta[{k}])") + """ AS beta, count(*) AS n_neighbors
       FROM edges e JOIN m ON m.id = e.dst GROUP BY e.src),
hp AS (SELECT n.id, n.label, list_sum(list_transform(range(12), lambda k: nb.beta[k + 1] * n.features[k + 1])) AS prediction,
              nb.n_neighbors
       FROM nodes n JOIN nb USING (id) WHERE n.fold = (SELECT held_out_fold FROM run))
"""

HOLDOUT_PREDICTIONS_SQL = BASE + _HOLDOUT + "SELECT id, label, prediction, label - prediction AS residual, n_neighbors FROM hp"

HOLDOUT_ERROR_SQL = BASE + _HOLDOUT + """
SELECT sum((label - prediction) ^ 2) AS sse, count(*) AS n_scored,
       (SELECT count(*) FROM nodes WHERE fold = (SELECT held_out_fold FROM run)) AS n_test,
       sqrt(sum((label - prediction) ^ 2) / count(*)) AS rmse
FROM hp"""

RESIDUAL_BY_GROUP_SQL = BASE + _HOLDOUT + """
SELECT r.product_group, count(*) AS n, sum((label - prediction) ^ 2) AS sse, avg(label - prediction) AS mean_residual
FROM hp JOIN node_rec r ON r.product_id = hp.id GROUP BY r.product_group"""

TOP_HOLDOUT_SQL = BASE + _HOLDOUT + """
SELECT CAST(row_number() OVER (ORDER BY abs(label - prediction) DESC, id) AS INTEGER) AS position,
       id, label, prediction, label - prediction AS residual
FROM hp ORDER BY abs(label - prediction) DESC, id LIMIT 20"""

EXPORT_MODEL_SQL = BASE + """
, v AS (SELECT r.run_id, n.id FROM train_runs r JOIN nodes n ON n.fold <> r.held_out_fold),
have AS (SELECT c.run_id, c.iteration, count(DISTINCT c.product_id) AS k FROM clean_ckpt c
         JOIN v ON v.run_id = c.run_id AND v.id = c.product_id GROUP BY c.run_id, c.iteration),
latest AS (SELECT h.run_id, max(h.iteration) AS it FROM have h
           JOIN (SELECT run_id, count(*) AS vs FROM v GROUP BY run_id) s USING (run_id) WHERE h.k = s.vs GROUP BY h.run_id)
SELECT c.run_id, CAST(l.it AS INTEGER) AS iteration, c.product_id AS id, arg_max(c.beta, c.written_at) AS beta
FROM clean_ckpt c JOIN latest l ON l.run_id = c.run_id AND l.it = c.iteration
JOIN v ON v.run_id = c.run_id AND v.id = c.product_id
GROUP BY c.run_id, l.it, c.product_id"""


def reference_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    out = {
        "parse_catalog": PARSE_CATALOG_SQL,
        "read_folds": READ_FOLDS_SQL,
        "index_field_lines": INDEX_FIELD_LINES_SQL,
        "fill_discontinued": FILL_DISCONTINUED_SQL,
        "encode_group": ENCODE_GROUP_SQL,
        "build_nodes": BUILD_NODES_SQL,
        "build_edges": BUILD_EDGES_SQL,
        "catalog_ingest_job": CATALOG_INGEST_SQL,
        "quarantine_bad_records": QUARANTINE_SQL,
        "catalog_quality_report": QUALITY_REPORT_SQL,
        "catalog_upsert": CATALOG_UPSERT_SQL,
        "duplicate_product_keys": DUPLICATE_KEYS_SQL,
        "declared_count_mismatch": COUNT_MISMATCH_SQL,
        "self_links": SELF_LINKS_SQL,
        "group_counts": GROUP_COUNTS_SQL,
        "rank_summary_by_group": RANK_SUMMARY_SQL,
        "fold_balance": FOLD_BALANCE_SQL,
        "link_degree_stats": LINK_DEGREE_SQL,
        "dangling_links": DANGLING_SQL,
        "reciprocal_links": RECIPROCAL_SQL,
        "top_linked_products": TOP_LINKED_SQL,
        "dedupe_checkpoints": DEDUPE_SQL,
        "checkpoint_vector_validation": VECTOR_VALIDATION_SQL,
        "load_checkpoint_model": LOAD_MODEL_SQL,
        "latest_complete_checkpoint": LATEST_COMPLETE_SQL,
        "checkpoint_orphans": ORPHANS_SQL,
        "coefficient_drift": DRIFT_SQL,
        "coefficient_slot_summary": SLOT_SUMMARY_SQL,
        "run_status_report": RUN_STATUS_SQL,
        "late_checkpoint_rows": LATE_ROWS_SQL,
        "export_run_model": EXPORT_MODEL_SQL,
        "predict": PREDICT_SQL,
        "neighbor_mean": NEIGHBOR_MEAN_SQL,
        "neighbor_difference": NEIGHBOR_DIFFERENCE_SQL,
        "objective": OBJECTIVE_SQL,
        "gradient": GRADIENT_SQL,
        "descent_step": DESCENT_STEP_SQL,
        "network_gradient_gap": GRADIENT_GAP_SQL,
        "score_all_products": SCORE_ALL_SQL,
        "split_folds": SPLIT_FOLDS_SQL,
        "neighbor_coverage": NEIGHBOR_COVERAGE_SQL,
        "holdout_predictions": HOLDOUT_PREDICTIONS_SQL,
        "holdout_error": HOLDOUT_ERROR_SQL,
        "residual_by_group": RESIDUAL_BY_GROUP_SQL,
        "top_holdout_errors": TOP_HOLDOUT_SQL,
    }
    out.update(EXTRACT_SQL)
    return out
