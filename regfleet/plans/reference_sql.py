"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL states exactly.

Each constant runs over the input tables registered as views under their own
names and returns the same rows as the job of the same name in
``regfleet.plans.queries``. The tests compare each job with its SQL.
"""

# One row per (device_id, t) of the stored stats history; a key with
# differing rows keeps its smallest row (as a whole), like the Spark job.
DEDUPE_HISTORY = """
WITH g AS (
  SELECT t, device_id, count(*)::INT AS n_copies,
         min(struct_pack(array_volts, array_amps, array_watts, bank_volts, bank_amps, bank_watts,
             out_volts, out_amps, out_watts, bank_temp, case_temp, charge_pct, energy_in_d, energy_in,
             energy_out_d, energy_out, bank_state, charger_state, output_state, device_clock,
             load_switch, night_flag, overheat_flag)) AS lo,
         max(struct_pack(array_volts, array_amps, array_watts, bank_volts, bank_amps, bank_watts,
             out_volts, out_amps, out_watts, bank_temp, case_temp, charge_pct, energy_in_d, energy_in,
             energy_out_d, energy_out, bank_state, charger_state, output_state, device_clock,
             load_switch, night_flag, overheat_flag)) AS hi
  FROM hist_stats GROUP BY t, device_id
)
SELECT t, device_id, n_copies, lo <> hi AS conflicting, unnest(lo)
FROM g
"""

# Each device's rows among its 500 newest distinct t, exact copies once.
LATEST_ROWS = """
WITH d AS (SELECT DISTINCT * FROM hist_stats),
r AS (SELECT *, dense_rank() OVER (PARTITION BY device_id ORDER BY t DESC) AS rk FROM d)
SELECT to_timestamp(t // 1000)::TIMESTAMP AS time, * EXCLUDE (rk)
FROM r WHERE rk <= 500
"""

# Newest clean settings row per device as (field, text) pairs; doubles in plain
# decimal notation without trailing zeros.
CONFIG_LATEST = """
WITH d AS (SELECT DISTINCT * FROM hist_config),
clean AS (
  SELECT * FROM d WHERE (device_id, t) IN (
    SELECT device_id, t FROM d GROUP BY device_id, t HAVING count(*) = 1)
),
latest AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY t DESC) = 1
),
txt AS (
  SELECT device_id, t,
    regexp_replace(regexp_replace(CAST(CAST(rated_volts AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\\.$', '') AS rated_volts,
    regexp_replace(regexp_replace(CAST(CAST(rated_amps AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\\.$', '') AS rated_amps,
    regexp_replace(regexp_replace(CAST(CAST(rated_watts AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\\.$', '') AS rated_watts,
    CAST(bank_kind AS VARCHAR) AS bank_kind,
    CAST(bank_capacity AS VARCHAR) AS bank_capacity,
    regexp_replace(regexp_replace(CAST(CAST(temp_comp AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\\.$', '') AS temp_comp,
    regexp_replace(regexp_replace(CAST(CAST(charge_limit_volts AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\\.$', '') AS charge_limit_volts,
    regexp_replace(regexp_replace(CAST(CAST(equalize_volts AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\\.$', '') AS equalize_volts,
    regexp_replace(regexp_replace(CAST(CAST(absorb_volts AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\\.$', '') AS absorb_volts,
    regexp_replace(regexp_replace(CAST(CAST(float_volts AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\\.$', '') AS float_volts,
    regexp_replace(regexp_replace(CAST(CAST(boost_return_volts AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\\.$', '') AS boost_return_volts,
    regexp_replace(regexp_replace(CAST(CAST(low_cutoff_volts AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\\.$', '') AS low_cutoff_volts,
    CAST(load_mode AS VARCHAR) AS load_mode,
    CAST(light_on_delay AS VARCHAR) AS light_on_delay,
    CAST(timer_on_1 AS VARCHAR) AS timer_on_1,
    CAST(timer_off_1 AS VARCHAR) AS timer_off_1,
    CAST(backlight_secs AS VARCHAR) AS backlight_secs
  FROM latest
)
SELECT device_id, to_timestamp(t // 1000)::TIMESTAMP AS time, field, value
FROM (UNPIVOT txt ON rated_volts, rated_amps, rated_watts, bank_kind, bank_capacity, temp_comp, charge_limit_volts, equalize_volts, absorb_volts, float_volts, boost_return_volts, low_cutoff_volts, load_mode, light_on_delay, timer_on_1, timer_off_1, backlight_secs INTO NAME field VALUE value)
"""


# Periods each device's stored stats history covers, split at gaps over one day.
HISTORY_COVERAGE_RANGES = """
WITH d AS (SELECT DISTINCT device_id, t FROM hist_stats),
b AS (
  SELECT device_id, t,
    CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 86400000 THEN 1 ELSE 0 END AS brk
  FROM d WINDOW w AS (PARTITION BY device_id ORDER BY t)
),
r AS (SELECT *, sum(brk) OVER (PARTITION BY device_id ORDER BY t) AS run FROM b)
SELECT device_id, min(t) AS start_t, max(t) AS end_t, count(*) AS n_rows, max(t) - min(t) AS span_ms
FROM r GROUP BY device_id, run
"""

# Fleet liveness as of 2026-03-09 00:00 UTC.
DEVICE_LIVENESS = """
WITH p AS (
  SELECT DISTINCT ON (device_id, poll_ms) device_id, poll_ms, blocks
  FROM polls WHERE poll_ms <= 1773014400000
),
per_poll AS (
  SELECT device_id, poll_ms,
    list_max([b.read_ms FOR b IN blocks]) AS answer_ms,
    list_max([b.read_ms FOR b IN blocks IF NOT coalesce(b.error, false) AND b.read_ms IS NOT NULL]) AS good_ms
  FROM p
),
agg AS (
  SELECT device_id, max(poll_ms) AS last_poll_ms, max(answer_ms) AS last_answer_ms,
         max(good_ms) AS last_good_ms, count(*) AS n_polls,
         max(CASE WHEN good_ms IS NOT NULL THEN poll_ms END) AS last_good_poll
  FROM per_poll GROUP BY device_id
)
SELECT a.device_id, last_poll_ms, last_answer_ms, last_good_ms, n_polls,
  (SELECT count(*) FROM per_poll q WHERE q.device_id = a.device_id
     AND (a.last_good_poll IS NULL OR q.poll_ms > a.last_good_poll)) AS silent_polls
FROM agg a
"""

# One row per distinct poll and requested address; the first block asking counts.
EXPLODE_POLLS = """
WITH p AS (
  SELECT DISTINCT ON (device_id, poll_ms) device_id, model, poll_ms, blocks FROM polls
),
b AS (
  SELECT device_id, model, poll_ms, unnest(blocks) AS b, generate_subscripts(blocks, 1) AS bi FROM p
),
c AS (
  SELECT device_id, model, poll_ms, bi, b, unnest(range(0, greatest(b.count, 0))) AS j FROM b
),
w AS (
  SELECT device_id, model, poll_ms, b.kind AS kind, (b.start + j)::INT AS address, bi,
    CASE
      WHEN coalesce(b.error, false) OR b.read_ms IS NULL THEN NULL
      WHEN b.kind IN ('input', 'holding') THEN b.words[j + 1]
      WHEN b.kind IN ('coil', 'discrete') THEN CASE b.bits[j + 1] WHEN true THEN 1 WHEN false THEN 0 END
    END::INT AS word,
    b.read_ms AS read_ms
  FROM c
)
SELECT device_id, model, poll_ms, kind, address, word, read_ms, word IS NULL AS error
FROM w
QUALIFY row_number() OVER (PARTITION BY device_id, poll_ms, kind, address ORDER BY bi) = 1
"""

# Quarantine list of the poll log.
POLL_REJECTS = """
WITH p AS (SELECT DISTINCT ON (device_id, poll_ms) * FROM polls),
b AS (SELECT device_id, poll_ms, unnest(blocks) AS b FROM p),
rep AS (
  SELECT device_id, poll_ms, 'repeated_poll' AS reason, '' AS block_kind, -1 AS block_start,
         (count(*) - 1)::INT AS n
  FROM polls GROUP BY device_id, poll_ms HAVING count(*) > 1
),
unk AS (
  SELECT device_id, poll_ms, 'unknown_model', '', -1, 1 FROM p
  WHERE model NOT IN (SELECT model FROM catalog_docs)
),
emp AS (SELECT device_id, poll_ms, 'empty_poll', '', -1, 1 FROM p WHERE len(blocks) = 0),
short AS (
  SELECT DISTINCT device_id, poll_ms, 'short_answer', b.kind, b.start, 1 FROM b
  WHERE NOT coalesce(b.error, false) AND b.read_ms IS NOT NULL
    AND b.kind IN ('input', 'holding', 'coil', 'discrete')
    AND (CASE WHEN b.kind IN ('input', 'holding') THEN coalesce(len(b.words), 0)
              ELSE coalesce(len(b.bits), 0) END) < b.count
),
bad AS (
  SELECT DISTINCT device_id, poll_ms, 'bad_block', coalesce(b.kind, ''), b.start, 1 FROM b
  WHERE b.count IS NULL OR b.count < 1 OR b.kind IS NULL
     OR b.kind NOT IN ('input', 'holding', 'coil', 'discrete')
)
SELECT * FROM rep UNION ALL SELECT * FROM unk UNION ALL SELECT * FROM emp
UNION ALL SELECT * FROM short UNION ALL SELECT * FROM bad
"""

# Catalog entries the loader refuses: bad names first, then every copy of a
# name repeated among a model's entries that are not disabled.
CATALOG_REJECTS = """
WITH d AS (SELECT model, doc::JSON AS j FROM catalog_docs),
c AS (
  SELECT model, j, unnest(json_keys(j, '$.registers')) AS category FROM d
),
e AS (
  SELECT model, category,
         unnest(CAST(json_extract(j, '$.registers.' || category) AS JSON[])) AS entry,
         generate_subscripts(CAST(json_extract(j, '$.registers.' || category) AS JSON[]), 1) AS position
  FROM c
),
live AS (
  SELECT model, category, position::INT AS position, entry->>'name' AS name FROM e
  WHERE coalesce(lower(entry->>'disable'), '') <> 'true'
),
judged AS (
  SELECT model, category, position, name,
    CASE WHEN name IS NULL OR NOT regexp_full_match(name, '[a-z][a-z_0-9]+') THEN 'bad_name'
         WHEN count(*) OVER (PARTITION BY model, name) > 1 THEN 'repeated_name' END AS reason
  FROM live
)
SELECT model, category, position, name, reason FROM judged WHERE reason IS NOT NULL
"""

# The accepted registers of every catalog document, as common table
# expressions (d, c, e, f, judged, regs) shared by the queries below.
CATALOG_CTES = """
d AS (SELECT model, doc::JSON AS j FROM catalog_docs),
c AS (
  SELECT model, j, unnest(json_keys(j, '$.registers')) AS category,
         generate_subscripts(json_keys(j, '$.registers'), 1) AS ci
  FROM d
),
e AS (
  SELECT model, category, ci,
         unnest(CAST(json_extract(j, '$.registers.' || category) AS JSON[])) AS entry,
         generate_subscripts(CAST(json_extract(j, '$.registers.' || category) AS JSON[]), 1) AS position
  FROM c
),
f AS (
  SELECT model, category, position::INT AS position,
    row_number() OVER (PARTITION BY model ORDER BY ci, position)::INT AS ordinal,
    entry->>'name' AS name, entry->>'type' AS kind,
    CASE WHEN regexp_full_match(trim(entry->>'address'), '[0-9A-Fa-f]+[hH]')
         THEN ('0x' || left(trim(entry->>'address'), -1))::INT
         ELSE TRY_CAST(trim(entry->>'address') AS INT) END AS address,
    coalesce(entry->>'dtype', 'short') AS dtype,
    coalesce(entry->>'scale', '1') AS scale_text,
    coalesce(entry->>'unit', '') AS unit,
    coalesce(entry->>'dbtable', 'none') AS dbtable,
    coalesce(lower(entry->>'skip_db') = 'true', false) AS skip_db,
    coalesce(lower(entry->>'write_only') = 'true', false) AS write_only,
    coalesce(lower(entry->>'read_alone') = 'true', false) AS read_alone,
    coalesce(lower(entry->>'signed') = 'true', false) AS signed,
    coalesce(lower(entry->>'disable') = 'true', false) AS disabled,
    entry->>'id' AS id, entry->>'description' AS description, entry
  FROM e
),
judged AS (
  SELECT *,
    CASE WHEN name IS NULL OR NOT regexp_full_match(name, '[a-z][a-z_0-9]+') THEN 'bad_name'
         WHEN count(*) OVER (PARTITION BY model, name) > 1 THEN 'repeated_name' END AS reason
  FROM f WHERE NOT disabled
),
regs AS (
  SELECT *, CASE dtype WHEN 'long' THEN 2 WHEN 'delay_smh' THEN 3 WHEN 'date_sm_hd_MY' THEN 3 ELSE 1 END AS width
  FROM judged WHERE reason IS NULL
)"""

# One row per accepted register per model.
CATALOG_REGISTERS = "WITH " + CATALOG_CTES + """
SELECT model, name, category, ordinal, kind, address, width::INT AS width, dtype,
       scale_text::DOUBLE AS scale, unit, dbtable, skip_db, write_only, read_alone, signed,
       (dbtable NOT IN ('', 'none') AND NOT skip_db AND NOT write_only) AS logged, id, description
FROM regs
"""

# Gathering register words per distinct poll (after CATALOG_CTES): cells of
# every block, the first block per address, and one row per present register
# with its words, error flags and time.
GATHER_CTES = """b AS (SELECT device_id, model, poll_ms, unnest(blocks) AS b, generate_subscripts(blocks, 1) AS bi FROM polls),
cells AS (
  SELECT device_id, model, poll_ms, bi, b.kind AS kind, b.start + j AS address,
    CASE
      WHEN coalesce(b.error, false) OR b.read_ms IS NULL THEN NULL
      WHEN b.kind IN ('input', 'holding') THEN b.words[j + 1]
      WHEN b.kind IN ('coil', 'discrete') THEN CASE b.bits[j + 1] WHEN true THEN 1 WHEN false THEN 0 END
    END::INT AS word,
    b.read_ms AS read_ms
  FROM (SELECT *, unnest(range(0, greatest(b.count, 0))) AS j FROM b)
),
first_cells AS (
  SELECT * FROM cells
  QUALIFY row_number() OVER (PARTITION BY device_id, poll_ms, kind, address ORDER BY bi) = 1
),
ra AS (SELECT r.*, unnest(range(0, r.width)) AS off FROM regs r),
jn AS (
  SELECT c.device_id, c.poll_ms, ra.model, ra.name, ra.off, c.word, c.read_ms
  FROM first_cells c JOIN ra ON c.model = ra.model AND c.kind = ra.kind AND c.address = ra.address + ra.off
),
g AS (
  SELECT device_id, poll_ms, model, name, count(*) AS n_present, count(word) AS n_words,
         count(DISTINCT read_ms) AS n_times, max(CASE WHEN off = 0 THEN read_ms END) AS read_ms,
         list(word ORDER BY off) AS words
  FROM jn GROUP BY device_id, poll_ms, model, name
),
rd AS (
  SELECT g.*, r.dtype, r.scale_text, r.signed, r.width,
    (n_present < r.width OR n_words < n_present OR n_times > 1) AS error
  FROM g JOIN regs r USING (model, name)
),
v AS (
  SELECT *, CASE WHEN NOT error THEN words END AS raw,
    words[1] AS w0, words[2] AS w1, words[3] AS w2
  FROM rd
)"""

# Decoded readings: each present register of each distinct poll, gathered from
# the first block that asked for each of its addresses, then decoded.
READINGS_SELECT = """
SELECT device_id, model, poll_ms, name, dtype,
  CASE WHEN NOT error THEN array_to_string(list_transform(words, lambda w: lpad(lower(hex(w)), 4, ' ')), ' ') END AS raw_hex,
  CASE WHEN error THEN NULL
       WHEN dtype = 'short' THEN ((CASE WHEN signed AND w0 >= 32768 THEN w0 - 65536 ELSE w0 END)::DECIMAL(20,0)
                                   * scale_text::DECIMAL(20,10))::DOUBLE
       WHEN dtype = 'long' THEN ((CASE WHEN (w1::BIGINT << 16 | w0) >= 2147483648
                                       THEN (w1::BIGINT << 16 | w0) - 4294967296
                                       ELSE (w1::BIGINT << 16 | w0) END)::DECIMAL(20,0)
                                  * scale_text::DECIMAL(20,10))::DOUBLE
  END AS value_num,
  CASE WHEN error THEN NULL
       WHEN dtype = 'delay_hm' THEN printf('%02d:%02d', w0 >> 8, w0 & 255)
       WHEN dtype = 'delay_smh' THEN printf('%02d:%02d:%02d', w2, w1, w0)
       WHEN dtype = 'date_sm_hd_MY' THEN printf('%04d-%02d-%02dT%02d:%02d:%02d',
            2000 + (w2 >> 8), w2 & 255, w1 >> 8, w1 & 255, w0 >> 8, w0 & 255)
  END AS value_text,
  read_ms, error
FROM v
"""

DECODE_READINGS = "WITH " + CATALOG_CTES + ",\n" + GATHER_CTES + READINGS_SELECT

# Raw words per present register; null words when the read failed, was partial or torn.
ASSEMBLE_READINGS = "WITH " + CATALOG_CTES + ",\n" + GATHER_CTES + """
SELECT device_id, model, poll_ms, name, raw, read_ms, error FROM v
"""

# Readings as a named CTE, for the jobs built on them.
_READINGS = "WITH " + CATALOG_CTES + ",\n" + GATHER_CTES + ",\nreadings AS (" + READINGS_SELECT + ")"

# Readings of logged registers, tagged with their history table.
ROUTE_READINGS = _READINGS + """
SELECT r.device_id, r.poll_ms, r.name, r.raw_hex, r.value_num, r.value_text, r.read_ms, g.dbtable, r.error
FROM readings r JOIN regs g USING (model, name)
WHERE g.dbtable NOT IN ('', 'none') AND NOT g.skip_db AND NOT g.write_only
"""

# First good reading and each good reading whose raw words changed, per device
# and register (registers neither skip_db nor write_only).
CHANGED_READINGS = _READINGS + """,
good AS (
  SELECT r.* FROM readings r JOIN regs g USING (model, name)
  WHERE NOT r.error AND NOT g.skip_db AND NOT g.write_only
)
SELECT device_id, poll_ms, name, raw_hex, value_num, value_text, read_ms FROM good
QUALIFY lag(raw_hex) OVER (PARTITION BY device_id, name ORDER BY poll_ms) IS DISTINCT FROM raw_hex
"""

# Daily minimum and maximum of numeric good readings.
DAILY_REGISTER_EXTREMES = _READINGS + """
SELECT device_id, name, CAST(to_timestamp(poll_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
       min(value_num) AS min_value, max(value_num) AS max_value, count(*) AS n_readings,
       min(poll_ms) AS first_poll_ms, max(poll_ms) AS last_poll_ms
FROM readings WHERE NOT error AND value_num IS NOT NULL
GROUP BY device_id, name, day
"""

# How often each model's registers fail, come back partial or torn.
REGISTER_FAULT_SUMMARY = "WITH " + CATALOG_CTES + ",\n" + GATHER_CTES + """,
flags AS (
  SELECT *, n_present < width AS partial, n_words < n_present AS failed,
         n_present >= width AND n_words >= n_present AND n_times > 1 AS torn
  FROM v
)
SELECT model, name, count(*) AS n_readings, sum(error::BIGINT) AS n_error,
       sum(partial::BIGINT) AS n_partial, sum(failed::BIGINT) AS n_failed, sum(torn::BIGINT) AS n_torn,
       count(DISTINCT device_id) AS n_devices
FROM flags GROUP BY model, name
"""

# Current state of every accepted register of each device's latest catalog model.
CURRENT_STATE = _READINGS + """,
dm AS (
  SELECT device_id, arg_max(model, poll_ms) AS model FROM polls
  WHERE model IN (SELECT model FROM catalog_docs) GROUP BY device_id
),
lu AS (
  SELECT device_id, max(list_max([b.read_ms FOR b IN blocks])) AS last_update_ms FROM polls GROUP BY device_id
),
gd AS (
  SELECT device_id, name, arg_max(struct_pack(raw_hex, value_num, value_text, read_ms), poll_ms) AS g
  FROM readings WHERE NOT error GROUP BY device_id, name
),
la AS (SELECT device_id, name, arg_max(error, poll_ms) AS e FROM readings GROUP BY device_id, name)
SELECT dm.device_id, dm.model, r.name,
  coalesce(gd.g.raw_hex, '') AS raw_hex,
  CASE WHEN gd.g IS NOT NULL THEN gd.g.value_num WHEN r.dtype IN ('short', 'long') THEN 0.0 END AS value_num,
  CASE WHEN gd.g IS NOT NULL THEN gd.g.value_text WHEN r.dtype NOT IN ('short', 'long') THEN '0' END AS value_text,
  coalesce(gd.g.read_ms, 0) AS read_ms,
  coalesce(la.e, true) AS error,
  lu.last_update_ms
FROM dm JOIN regs r ON r.model = dm.model
LEFT JOIN gd ON gd.device_id = dm.device_id AND gd.name = r.name
LEFT JOIN la ON la.device_id = dm.device_id AND la.name = r.name
LEFT JOIN lu ON lu.device_id = dm.device_id
"""

# Labelled status fields of every accepted register (after CATALOG_CTES).
STATUS_FIELD_CTES = """
fk AS (
  SELECT model, name AS register, entry, unnest(json_keys(entry, '$.status_bits')) AS key FROM regs
),
fields AS (
  SELECT model, register, key,
    split_part(key, '|', 1) AS mask_text,
    CASE WHEN strpos(key, '|') > 0 THEN substr(key, strpos(key, '|') + 1) ELSE '' END AS tag,
    register || '.' || split_part(key, '|', 1) AS field_id,
    CASE WHEN regexp_full_match(split_part(key, '|', 1), '[0-9A-Fa-f]+[hH]')
         THEN ('0x' || left(split_part(key, '|', 1), -1))::INT
         ELSE TRY_CAST(split_part(key, '|', 1) AS INT) END AS mask,
    json_extract(entry, '$.status_bits."' || key || '"') AS labels
  FROM fk
),
labels AS (
  SELECT model, register, mask_text, tag, field_id, mask,
    unnest(json_keys(labels)) AS code_text, labels
  FROM fields
),
labelled AS (
  SELECT model, register, mask_text, tag, field_id, mask,
    CASE WHEN regexp_full_match(code_text, '[0-9A-Fa-f]+[hH]')
         THEN ('0x' || left(code_text, -1))::INT ELSE TRY_CAST(code_text AS INT) END AS code,
    json_extract_string(labels, '$."' || code_text || '"') AS label
  FROM labels
)"""

# Labelled status fields: one row per label.
CATALOG_STATUS_FIELDS = "WITH " + CATALOG_CTES + ",\n" + STATUS_FIELD_CTES + """
SELECT model, register, mask_text, tag, field_id, mask,
       bit_count((mask & -mask) - 1)::INT AS shift, code, label
FROM labelled
"""

# Flagship: each device's newest clean stats row, one row per labelled field of
# model sc20 (status words bank_state, charger_state and output_state).
STATUS_LATEST = "WITH " + CATALOG_CTES + ",\n" + STATUS_FIELD_CTES + """,
h AS (SELECT DISTINCT * FROM hist_stats),
k AS (SELECT device_id, t FROM h GROUP BY device_id, t HAVING count(*) = 1),
latest AS (
  SELECT h.* FROM h SEMI JOIN k USING (device_id, t)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY t DESC) = 1
),
words AS (
  UNPIVOT (SELECT device_id, t, bank_state, charger_state, output_state FROM latest)
  ON bank_state, charger_state, output_state INTO NAME register VALUE word
),
sf AS (
  SELECT DISTINCT register, field_id, tag, mask FROM labelled WHERE model = 'sc20'
),
coded AS (
  SELECT w.device_id, w.t, sf.field_id, sf.tag,
         ((w.word & sf.mask) >> bit_count((sf.mask & -sf.mask) - 1))::INT AS code
  FROM words w JOIN sf USING (register)
)
SELECT c.device_id, to_timestamp(c.t // 1000)::TIMESTAMP AS time, c.field_id AS id, c.tag AS descr, c.code,
       l.label AS msg
FROM coded c LEFT JOIN labelled l ON l.model = 'sc20' AND l.field_id = c.field_id AND l.code = c.code
"""

# How many devices show each code of each field on the status dashboard.
FLEET_STATUS_COUNTS = "WITH s AS (" + STATUS_LATEST + """)
SELECT id, code, any_value(descr) AS descr, any_value(msg) AS msg, count(DISTINCT device_id) AS n_devices
FROM s GROUP BY id, code
"""

# Every move of a device's status field to a different code in the clean history.
STATUS_TRANSITIONS = "WITH " + CATALOG_CTES + ",\n" + STATUS_FIELD_CTES + """,
h AS (SELECT DISTINCT * FROM hist_stats),
k AS (SELECT device_id, t FROM h GROUP BY device_id, t HAVING count(*) = 1),
clean AS (SELECT h.* FROM h SEMI JOIN k USING (device_id, t)),
words AS (
  UNPIVOT (SELECT device_id, t, bank_state, charger_state, output_state FROM clean)
  ON bank_state, charger_state, output_state INTO NAME register VALUE word
),
sf AS (SELECT DISTINCT register, field_id, mask FROM labelled WHERE model = 'sc20'),
coded AS (
  SELECT w.device_id, w.t, sf.field_id AS id,
         ((w.word & sf.mask) >> bit_count((sf.mask & -sf.mask) - 1))::INT AS code
  FROM words w JOIN sf USING (register)
),
moves AS (
  SELECT *, lag(code) OVER (PARTITION BY device_id, id ORDER BY t) AS from_code,
         row_number() OVER (PARTITION BY device_id, id ORDER BY t) AS rn
  FROM coded
)
SELECT m.device_id, m.id, m.t, m.from_code, m.code AS to_code, l.label AS msg
FROM moves m LEFT JOIN labelled l ON l.model = 'sc20' AND l.field_id = m.id AND l.code = m.code
WHERE m.rn = 1 OR m.from_code <> m.code
"""
