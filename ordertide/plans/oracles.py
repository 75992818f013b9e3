"""DuckDB SQL stating what the jobs return, written straight from their definitions.

Each query runs over the data folder's tables registered as views under their
own names (``order_messages``, ``stored_orders``, ...). They restate the rules
row by row, without the distributed tricks of the Spark jobs, so comparing
the two checks the jobs. Jobs without an exact answer (sketches, JSON text
whose spacing is free, batch cuts left open) have none.
"""

from __future__ import annotations

ORDER_COLUMNS = (
    "order_id, user_id, product_id, product_name, category, price, quantity, "
    "order_date, order_status, delivery_date, updated_time"
)
_STRING_FIELDS = ("order_id", "user_id", "product_id", "product_name", "category", "order_status")
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _decode_select(t: str, o: str) -> str:
    """Select list decoding text column ``t`` by the wire-format rules.

    ``o`` is the same text as JSON when it is one JSON object, else NULL.
    """
    obj = f"({o} IS NOT NULL)"

    def ty(f: str) -> str:
        return f"json_type({o}, '$.{f}')"

    def present(f: str) -> str:
        return f"({ty(f)} IS NOT NULL AND {ty(f)} <> 'NULL')"

    def s(f: str) -> str:
        return f"json_extract_string({o}, '$.{f}')"

    cols = []
    for f in _STRING_FIELDS:
        cols.append(
            f"CASE WHEN {ty(f)} = 'VARCHAR' THEN {s(f)} WHEN {present(f)} "
            f"THEN CAST(json_extract({o}, '$.{f}') AS VARCHAR) END AS {f}"
        )
    price = f"CASE WHEN {ty('price')} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract({o}, '$.price') AS DOUBLE) END"
    qty_raw = f"TRY_CAST(json_extract({o}, '$.quantity') AS BIGINT)"
    qty = f"CASE WHEN {ty('quantity')} IN ('BIGINT', 'UBIGINT') AND {qty_raw} BETWEEN -2147483648 AND 2147483647 THEN CAST({qty_raw} AS INTEGER) END"

    def date(f: str) -> str:
        return (
            f"CASE WHEN {ty(f)} = 'VARCHAR' AND regexp_full_match({s(f)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({s(f)}, '%Y-%m-%d') AS DATE) END"
        )

    ut = (
        f"CASE WHEN {ty('updated_time')} = 'VARCHAR' AND regexp_full_match({s('updated_time')}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN timezone('UTC', try_strptime({s('updated_time')}, '%Y-%m-%d %H:%M:%S')) "
        f"WHEN {ty('updated_time')} IN ('BIGINT', 'UBIGINT') THEN to_timestamp(CAST(json_extract({o}, '$.updated_time') AS BIGINT)) END"
    )
    cols += [
        f"{price} AS price",
        f"{qty} AS quantity",
        f"{date('order_date')} AS order_date",
        f"{date('delivery_date')} AS delivery_date",
        f"{ut} AS updated_time",
    ]
    failed = " OR ".join(
        [
            f"({present('price')} AND ({price}) IS NULL)",
            f"({present('quantity')} AND ({qty}) IS NULL)",
            f"({present('order_date')} AND ({date('order_date')}) IS NULL)",
            f"({present('delivery_date')} AND ({date('delivery_date')}) IS NULL)",
            f"({present('updated_time')} AND ({ut}) IS NULL)",
        ]
    )
    blank = f"({t} IS NULL OR trim({t}, {_WS}) = '')"
    cols.append(f"(NOT {blank} AND (NOT {obj} OR {failed})) AS is_corrupt")
    return ", ".join(cols)


# Distinct messages, decoded order messages, batch plan and the upserted table.
FEED_CTES = f"""
all_msgs AS (
  SELECT * EXCLUDE (_dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") AS _dup
    FROM order_messages) WHERE _dup = 1
),
msgs AS (SELECT * FROM all_msgs WHERE topic = 'shop.order-updates'),
dec_raw AS (SELECT *, decode("value") AS raw_value FROM msgs),
dec_json AS (
  SELECT *, CASE WHEN json_type(TRY_CAST(raw_value AS JSON)) = 'OBJECT' THEN TRY_CAST(raw_value AS JSON) END AS _obj
  FROM dec_raw
),
dec AS (
  SELECT topic, "partition", "offset", "timestamp", "key", "value", raw_value, {_decode_select('raw_value', '_obj')}
  FROM dec_json
),
plan AS (SELECT DISTINCT batch_id, topic, "partition", end_offset, batch_time FROM offset_log),
assigned AS (
  SELECT d.*, (SELECT min(p.batch_id) FROM plan p
               WHERE p.topic = d.topic AND p."partition" = d."partition" AND p.end_offset > d."offset") AS batch_id
  FROM dec d
),
cand AS (
  SELECT {ORDER_COLUMNS}, 0 AS src, CAST(NULL AS INTEGER) AS p, CAST(NULL AS BIGINT) AS o
  FROM stored_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT {ORDER_COLUMNS}, 1, "partition", "offset" FROM dec WHERE order_id IS NOT NULL
),
t AS (
  SELECT {ORDER_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_time DESC NULLS LAST, src DESC,
                                 p DESC NULLS LAST, o DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM cand) WHERE rn = 1
)
"""

REJECT_REASON = "CASE WHEN is_corrupt THEN 'corrupt' WHEN NULLIF(trim(order_id, {ws}), '') IS NULL THEN 'missing_key' END".format(
    ws=_WS
)


def _clean(col: str) -> str:
    return f"NULLIF(trim({col}, {_WS}), '') AS {col}"


CLEAN_COLUMNS = ", ".join(_clean(c) if c in _STRING_FIELDS else c for c in ORDER_COLUMNS.split(", "))

DECODE_ORDERS_SQL = f'SELECT topic, "partition", "offset", {ORDER_COLUMNS} FROM dec'

SOURCE_KEY_VALUE_SQL = 'SELECT topic, "partition", "offset", decode("key") AS key, decode("value") AS value FROM msgs'

MULTI_TOPIC_SUBSCRIBE_SQL = f"""
SELECT a.topic, a."partition", a."offset", {', '.join('d.' + c for c in ORDER_COLUMNS.split(', '))}
FROM all_msgs a LEFT JOIN dec d ON a.topic = d.topic AND a."partition" = d."partition" AND a."offset" = d."offset"
WHERE a.topic IN ('shop.order-updates', 'shop.audit-trail')
"""

STREAM_FROM_START_OFFSETS_SQL = """
SELECT m."key", m."value", m.topic, m."partition", m."offset", m."timestamp", m."timestampType"
FROM msgs m LEFT JOIN (SELECT DISTINCT topic, "partition", start_offset FROM start_offsets) s
  ON m.topic = s.topic AND m."partition" = s."partition"
WHERE s.start_offset IS NULL OR m."offset" >= s.start_offset
"""

LAND_RAW_MESSAGES_SQL = 'SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType" FROM msgs'

CLEAN_ORDERS_SQL = f"""
SELECT topic, "partition", "offset", {CLEAN_COLUMNS} FROM dec WHERE ({REJECT_REASON}) IS NULL
"""

REJECT_ORDERS_SQL = f"""
SELECT topic, "partition", "offset", raw_value, reason FROM (SELECT *, {REJECT_REASON} AS reason FROM dec)
WHERE reason IS NOT NULL
"""

DECODE_QUALITY_REPORT_SQL = f"""
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE reason = 'corrupt') AS corrupt,
       count(*) FILTER (WHERE reason = 'missing_key') AS missing_key,
       count(*) FILTER (WHERE updated_time IS NULL) AS null_updated_time,
       count(*) FILTER (WHERE reason IS NULL) AS clean
FROM (SELECT *, {REJECT_REASON} AS reason FROM dec) GROUP BY 1
"""

UNKNOWN_PAYLOAD_FIELDS_SQL = """
SELECT field_name, count(*) AS messages, min("timestamp") AS first_seen FROM (
  SELECT DISTINCT "partition", "offset", "timestamp", unnest(json_keys(_obj)) AS field_name
  FROM dec_json WHERE _obj IS NOT NULL)
WHERE field_name NOT IN ('order_id', 'user_id', 'product_id', 'product_name', 'category', 'price', 'quantity',
                         'order_date', 'order_status', 'delivery_date', 'updated_time')
GROUP BY field_name
"""

OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing FROM (
  SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM order_messages))
WHERE nxt - "offset" > 1
"""

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS messages, count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(DISTINCT "offset") / sum(count(DISTINCT "offset")) OVER (PARTITION BY topic) AS share
FROM order_messages GROUP BY topic, "partition"
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT "partition" AS first_partition, "offset" AS first_offset, copies, span_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY "key", "value" ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY "key", "value") AS copies,
         (epoch_us(max("timestamp") OVER (PARTITION BY "key", "value"))
          - epoch_us(min("timestamp") OVER (PARTITION BY "key", "value"))) / 1e6 AS span_seconds
  FROM msgs WHERE "value" IS NOT NULL)
WHERE rn = 1 AND copies >= 2
"""

BUSIEST_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, order_id ASC) AS INTEGER) AS rank, order_id, messages,
       messages / (SELECT count(*) FROM dec) AS share
FROM (SELECT order_id, count(*) AS messages FROM dec WHERE order_id IS NOT NULL GROUP BY order_id)
ORDER BY messages DESC, order_id ASC LIMIT 10
"""

BATCH_SIZES_SQL = """
SELECT b.batch_id, count(a.batch_id) AS messages, CAST(count(DISTINCT a."partition") AS INTEGER) AS partitions,
       b.batch_id IN (SELECT batch_id FROM batch_commits) AS committed, count(a.batch_id) > 3000 AS over_cap
FROM (SELECT DISTINCT batch_id FROM offset_log) b LEFT JOIN assigned a ON a.batch_id = b.batch_id
GROUP BY b.batch_id
"""

BATCH_LATENCY_SQL = """
SELECT c.batch_id, count(a.batch_id) AS messages, max(a."timestamp") AS latest_arrival, p.planned_at, c.committed_at,
       (epoch_us(c.committed_at) - epoch_us(max(a."timestamp"))) / 1e6 AS end_to_end_seconds,
       (epoch_us(c.committed_at) - epoch_us(p.planned_at)) / 1e6 AS processing_seconds
FROM batch_commits c
JOIN (SELECT batch_id, max(batch_time) AS planned_at FROM offset_log GROUP BY batch_id) p ON p.batch_id = c.batch_id
LEFT JOIN assigned a ON a.batch_id = c.batch_id
GROUP BY c.batch_id, p.planned_at, c.committed_at
"""

CONSUMER_LAG_SQL = """
WITH pos AS (SELECT DISTINCT topic, "partition", end_offset AS committed_offset FROM offset_log
             WHERE batch_id = (SELECT max(batch_id) FROM batch_commits))
SELECT m.topic, m."partition", max(m."offset") + 1 AS latest_offset, max(pos.committed_offset) AS committed_offset,
       count(*) FILTER (WHERE pos.committed_offset IS NULL OR m."offset" >= pos.committed_offset) AS lag
FROM msgs m LEFT JOIN pos ON pos.topic = m.topic AND pos."partition" = m."partition"
GROUP BY m.topic, m."partition"
"""

ORDER_STREAM_RESUME_SQL = """
WITH c AS (SELECT max(batch_id) AS last FROM batch_commits),
pos AS (SELECT DISTINCT topic, "partition", end_offset AS start_at FROM offset_log WHERE batch_id = (SELECT last FROM c))
SELECT m."key", m."value", m.topic, m."partition", m."offset", m."timestamp", m."timestampType",
       (SELECT min(p.batch_id) FROM plan p WHERE p.topic = m.topic AND p."partition" = m."partition"
          AND p.end_offset > m."offset" AND (p.batch_id > (SELECT last FROM c) OR (SELECT last FROM c) IS NULL)) AS replay_batch_id
FROM msgs m LEFT JOIN pos ON pos.topic = m.topic AND pos."partition" = m."partition"
WHERE pos.start_at IS NULL OR m."offset" >= pos.start_at
"""

RANK_VERSIONS_SQL = """
SELECT topic, "partition", "offset", order_id, updated_time,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY updated_time DESC NULLS LAST, "partition" DESC, "offset" DESC) AS INTEGER) AS version_rank
FROM dec
"""

LATEST_PER_KEY_SQL = f"""
SELECT {ORDER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_time DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
  FROM dec) WHERE rn = 1
"""

LATEST_PER_KEY_PER_BATCH_SQL = f"""
SELECT batch_id, {ORDER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, order_id ORDER BY updated_time DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
  FROM assigned WHERE batch_id IS NOT NULL) WHERE rn = 1
"""

LATE_VERSION_ARRIVALS_SQL = """
SELECT topic, "partition", "offset", order_id, updated_time, newest_before FROM (
  SELECT *, max(updated_time) OVER (PARTITION BY order_id ORDER BY "timestamp", "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM dec WHERE order_id IS NOT NULL AND updated_time IS NOT NULL)
WHERE newest_before > updated_time
"""

TIED_LATEST_VERSIONS_SQL = f"""
WITH mx AS (SELECT order_id, max(updated_time) AS updated_time FROM dec WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, updated_time, count(DISTINCT ({ORDER_COLUMNS})) AS versions
FROM dec d SEMI JOIN mx USING (order_id, updated_time)
GROUP BY order_id, updated_time HAVING count(DISTINCT ({ORDER_COLUMNS})) >= 2
"""

CATEGORY_MOVES_SQL = f"""
WITH latest AS ({LATEST_PER_KEY_SQL})
SELECT d.order_id, count(DISTINCT d.category) AS categories, any_value(l.category) AS latest_category
FROM dec d LEFT JOIN latest l ON l.order_id = d.order_id
WHERE d.order_id IS NOT NULL GROUP BY d.order_id HAVING count(DISTINCT d.category) >= 2
"""

ORDER_VERSION_HISTORY_SQL = """
SELECT order_id, topic, "partition", "offset", order_status, category, updated_time AS valid_from,
       lead(updated_time) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM dec WHERE order_id IS NOT NULL AND updated_time IS NOT NULL
WINDOW w AS (PARTITION BY order_id ORDER BY updated_time, "partition", "offset")
"""

STATUS_TRANSITION_COUNTS_SQL = """
SELECT from_status, to_status, count(*) AS transitions FROM (
  SELECT lag(lower(trim(order_status))) OVER w AS from_status, lower(trim(order_status)) AS to_status,
         lag(1) OVER w AS has_prev
  FROM dec WHERE order_id IS NOT NULL AND updated_time IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY updated_time, "partition", "offset"))
WHERE has_prev IS NOT NULL GROUP BY from_status, to_status
"""

USER_UPDATE_SESSIONS_SQL = """
SELECT user_id, min(updated_time) AS session_start, max(updated_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS updates, count(DISTINCT order_id) AS orders FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR updated_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY updated_time, "partition", "offset") AS session
  FROM (SELECT *, lag(updated_time) OVER (PARTITION BY user_id ORDER BY updated_time, "partition", "offset") AS prev
        FROM dec WHERE user_id IS NOT NULL AND updated_time IS NOT NULL))
GROUP BY user_id, session
"""

ORDER_STATUS_AS_OF_SQL = """
SELECT order_id, order_status, updated_time FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_time DESC, src DESC, p DESC NULLS LAST,
                               o DESC NULLS LAST, category DESC NULLS LAST) AS rn
  FROM cand WHERE updated_time IS NOT NULL AND updated_time <= TIMESTAMPTZ '2025-06-01 00:00:00+00')
WHERE rn = 1
"""

MERGE_UPSERT_SQL = f"SELECT {ORDER_COLUMNS} FROM t"

REPLACED_BATCH_SQL = f"""
SELECT {ORDER_COLUMNS} FROM stored_orders s
WHERE NOT EXISTS (SELECT 1 FROM reduced r WHERE r.category IS NOT DISTINCT FROM s.category)
UNION ALL SELECT {ORDER_COLUMNS} FROM reduced
"""

MERGE_REPLACE_PARTITIONS_SQL = f"""
WITH reduced AS (SELECT {ORDER_COLUMNS} FROM ({LATEST_PER_KEY_SQL}))
{REPLACED_BATCH_SQL}
"""

REPLACE_STREAM_CTE = f"""
per_batch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, order_id ORDER BY updated_time DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
    FROM assigned WHERE batch_id IS NOT NULL) WHERE rn = 1
),
reduced AS (
  SELECT {ORDER_COLUMNS} FROM (SELECT *, max(batch_id) OVER (PARTITION BY category) AS last_batch FROM per_batch)
  WHERE batch_id = last_batch
)
"""

ORDER_STREAM_REPLACE_PARTITIONS_SQL = f"WITH {REPLACE_STREAM_CTE} {REPLACED_BATCH_SQL}"

TABLE_AS_STORED_SQL = f"SELECT {ORDER_COLUMNS} FROM stored_orders"

LOOKUP_STATUS_SQL = "SELECT p.probe_id, p.order_id, t.order_status FROM order_probes p LEFT JOIN t ON t.order_id = p.order_id"

FILTER_IN_LIST_SQL = f"SELECT {ORDER_COLUMNS} FROM t WHERE order_id IN (SELECT order_id FROM order_probes WHERE order_id IS NOT NULL)"

COUNT_ORDERS_SQL = "SELECT count(*) AS order_count FROM t WHERE order_id IN (SELECT order_id FROM order_probes WHERE order_id IS NOT NULL)"

INTEGRITY_MATCH_SQL = """
SELECT p.probe_id, count(t.order_id) AS match_count
FROM order_probes p LEFT JOIN t ON t.order_id = p.order_id AND t.product_name = p.product_name
GROUP BY p.probe_id
"""

MOST_RECENT_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY updated_time DESC NULLS LAST, order_id DESC) AS INTEGER) AS rank, order_id, updated_time
FROM t ORDER BY updated_time DESC NULLS LAST, order_id DESC LIMIT 2
"""

RECENT_ORDERS_PER_CATEGORY_SQL = """
SELECT category, rank, order_id, updated_time FROM (
  SELECT category, order_id, updated_time,
         CAST(row_number() OVER (PARTITION BY category ORDER BY updated_time DESC NULLS LAST, order_id DESC) AS INTEGER) AS rank
  FROM t) WHERE rank <= 2
"""

CATEGORY_SUMMARY_SQL = """
SELECT category, count(*) AS orders, COALESCE(sum(quantity), 0) AS units,
       COALESCE(sum(price * quantity), 0) AS revenue,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'completed') AS completed,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'pending') AS pending,
       max(updated_time) AS last_update
FROM t GROUP BY category
"""

DUPLICATE_ORDER_ROWS_SQL = """
SELECT order_id, count(*) AS rows, count(DISTINCT category) AS categories, max(updated_time) AS newest
FROM stored_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

MERGE_CHANGE_SUMMARY_SQL = """
WITH win AS (
  SELECT order_id, src FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_time DESC NULLS LAST, src DESC,
                                 p DESC NULLS LAST, o DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM cand) WHERE rn = 1),
src AS (SELECT order_id, max(src = 0) AS has_stored, max(src = 1) AS has_msg FROM cand GROUP BY order_id)
SELECT outcome, count(*) AS orders FROM (
  SELECT CASE WHEN NOT has_stored THEN 'inserted' WHEN w.src = 1 THEN 'updated'
              WHEN has_msg THEN 'stale_ignored' ELSE 'untouched' END AS outcome
  FROM win w JOIN src s ON s.order_id = w.order_id)
GROUP BY outcome
"""

COMMITTED_TABLE_STATE_SQL = f"""
SELECT {ORDER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_time DESC NULLS LAST, src DESC,
                               p DESC NULLS LAST, o DESC NULLS LAST, category DESC NULLS LAST) AS rn
  FROM (
    SELECT {ORDER_COLUMNS}, 0 AS src, CAST(NULL AS INTEGER) AS p, CAST(NULL AS BIGINT) AS o
    FROM stored_orders WHERE order_id IS NOT NULL
    UNION ALL
    SELECT {ORDER_COLUMNS}, 1, "partition", "offset" FROM assigned
    WHERE order_id IS NOT NULL AND batch_id <= (SELECT max(batch_id) FROM batch_commits)))
WHERE rn = 1
"""

TABLE_CHANGES_PER_BATCH_SQL = f"""
WITH c AS (
  SELECT {ORDER_COLUMNS}, 0 AS src, CAST(NULL AS INTEGER) AS p, CAST(NULL AS BIGINT) AS o, CAST(NULL AS BIGINT) AS batch_id
  FROM stored_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT {ORDER_COLUMNS}, 1, "partition", "offset", batch_id FROM assigned WHERE order_id IS NOT NULL AND batch_id IS NOT NULL
),
best AS (
  SELECT *, {{'k0': updated_time IS NOT NULL, 'k1': COALESCE(epoch_us(updated_time), 0), 'k2': src,
             'k3': COALESCE(p, -1), 'k4': COALESCE(o, -1), 'k5': category IS NOT NULL, 'k6': COALESCE(category, '')}} AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, order_id ORDER BY updated_time DESC NULLS LAST, src DESC,
                                     p DESC NULLS LAST, o DESC NULLS LAST, category DESC NULLS LAST) AS rn FROM c)
  WHERE rn = 1
),
prev AS (
  SELECT *, max({{'k': k, 'cat': category}}) OVER (PARTITION BY order_id ORDER BY COALESCE(batch_id, -1)
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pr
  FROM best
)
SELECT batch_id, order_id, CASE WHEN pr IS NULL THEN 'insert' ELSE 'update' END AS change,
       pr.cat AS old_category, category AS new_category, updated_time
FROM prev WHERE batch_id IS NOT NULL AND (pr IS NULL OR k > pr.k)
"""

REPLACE_VS_UPSERT_DIFF_SQL = f"""
WITH {REPLACE_STREAM_CTE},
r AS ({REPLACED_BATCH_SQL}),
ra AS (SELECT order_id, count(*) AS r_rows, any_value(({ORDER_COLUMNS})) AS rrow FROM r WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT t.order_id, CASE WHEN COALESCE(ra.r_rows, 0) = 0 THEN 'lost' WHEN ra.r_rows >= 2 THEN 'duplicated' ELSE 'stale' END AS kind,
       COALESCE(ra.r_rows, 0) AS r_rows
FROM t LEFT JOIN ra ON ra.order_id = t.order_id
WHERE COALESCE(ra.r_rows, 0) <> 1 OR (({ORDER_COLUMNS.replace(', ', ', t.').replace('order_id', 't.order_id', 1)})) IS DISTINCT FROM ra.rrow
"""

ORDER_STREAM_CLEAN_UPSERT_SQL = f"""
WITH cleaned AS (SELECT "partition", "offset", {CLEAN_COLUMNS} FROM dec WHERE ({REJECT_REASON}) IS NULL),
cc AS (
  SELECT {ORDER_COLUMNS}, 0 AS src, CAST(NULL AS INTEGER) AS p, CAST(NULL AS BIGINT) AS o
  FROM stored_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT {ORDER_COLUMNS}, 1, "partition", "offset" FROM cleaned WHERE order_id IS NOT NULL
)
SELECT {ORDER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_time DESC NULLS LAST, src DESC,
                               p DESC NULLS LAST, o DESC NULLS LAST, category DESC NULLS LAST) AS rn
  FROM cc) WHERE rn = 1
"""

LIVE_STATUS_COUNTS_SQL = "SELECT lower(trim(order_status)) AS order_status, count(*) AS messages FROM dec GROUP BY 1"

HOURLY_UPDATES_STREAM_SQL = """
WITH rows AS (SELECT * FROM assigned WHERE batch_id IS NOT NULL AND updated_time IS NOT NULL),
pb AS (SELECT batch_id, max(updated_time) AS mx FROM rows GROUP BY batch_id),
wm AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS wm FROM pb),
kept AS (SELECT r.* FROM rows r JOIN wm ON wm.batch_id = r.batch_id WHERE wm.wm IS NULL OR r.updated_time >= wm.wm)
SELECT to_timestamp(floor(epoch(updated_time) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(updated_time) / 3600) * 3600 + 3600) AS window_end, count(*) AS updates
FROM kept GROUP BY 1, 2
"""

# Landed order files: BOM dropped, whole text one JSON array of objects or one object.
FILE_CTES = f"""
files_txt AS (
  SELECT file_path, modified_at, regexp_replace(content, '^\\x{{FEFF}}', '') AS txt FROM order_files
),
files_json AS (SELECT *, TRY_CAST(txt AS JSON) AS j FROM files_txt),
files_ok AS (
  SELECT * FROM files_json
  WHERE json_type(j) = 'OBJECT'
     OR (json_type(j) = 'ARRAY'
         AND list_bool_and(list_transform(CAST(json_extract(j, '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT')) IS NOT FALSE)
),
file_elems AS (
  SELECT file_path, modified_at, unnest(els) AS elem, generate_subscripts(els, 1) AS pos FROM (
    SELECT file_path, modified_at,
           CASE WHEN json_type(j) = 'ARRAY' THEN CAST(json_extract(j, '$[*]') AS JSON[]) ELSE [j] END AS els
    FROM files_ok)
),
file_rows AS (
  SELECT file_path, modified_at, pos, {_decode_select('CAST(elem AS VARCHAR)', 'elem')} FROM file_elems
)
"""

REJECTED_FILES_SQL = f"""
WITH {FILE_CTES.strip()}
SELECT file_path, modified_at, 'unparseable' AS reason FROM order_files
WHERE file_path NOT IN (SELECT file_path FROM files_ok)
"""

ORDER_FILE_LOAD_SQL = f"""
WITH {FILE_CTES.strip()},
fc AS (
  SELECT {ORDER_COLUMNS}, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS m, CAST(NULL AS VARCHAR) AS fp, CAST(NULL AS BIGINT) AS pos
  FROM stored_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT {ORDER_COLUMNS}, 1, modified_at, file_path, pos FROM file_rows WHERE order_id IS NOT NULL
)
SELECT {ORDER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_time DESC NULLS LAST, src DESC, m DESC NULLS LAST,
                               fp DESC NULLS LAST, pos DESC NULLS LAST, category DESC NULLS LAST) AS rn
  FROM fc) WHERE rn = 1
"""

OVERWRITE_PARTITIONS_SQL = f"""
WITH {FILE_CTES.strip()}
SELECT {ORDER_COLUMNS} FROM stored_orders s
WHERE NOT EXISTS (SELECT 1 FROM file_rows r WHERE r.category IS NOT DISTINCT FROM s.category)
UNION ALL SELECT {ORDER_COLUMNS} FROM file_rows
"""

ORDER_TABLE_SNAPSHOTS_SQL = """
WITH reduced AS (
  SELECT batch_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, order_id ORDER BY updated_time DESC NULLS LAST,
                                 "partition" DESC, "offset" DESC) AS rn
    FROM assigned WHERE batch_id IS NOT NULL) WHERE rn = 1
),
written AS (SELECT batch_id, category, count(*) AS n FROM reduced GROUP BY ALL),
held AS (SELECT category, count(*) AS n FROM stored_orders GROUP BY ALL),
steps AS (
  SELECT w.batch_id, w.n, coalesce(lag(w.n) OVER (PARTITION BY w.category ORDER BY w.batch_id), h.n, 0) AS gone
  FROM written w LEFT JOIN held h ON h.category IS NOT DISTINCT FROM w.category
)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS added_records, CAST(sum(gone) AS BIGINT) AS deleted_records, count(*) AS changed_partitions,
       CAST((SELECT count(*) FROM stored_orders) + sum(sum(n) - sum(gone)) OVER (ORDER BY batch_id) AS BIGINT) AS total_records
FROM steps GROUP BY batch_id
"""

ORDER_STREAM_CONTINUOUS_SQL = """
WITH slices AS (SELECT DISTINCT batch_id FROM plan WHERE topic = 'shop.order-updates'),
versions AS (
  SELECT order_id, category, quantity, order_status, updated_time, 0 AS src, 0 AS p, 0 AS o, CAST(NULL AS BIGINT) AS batch_id
  FROM stored_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, category, quantity, order_status, updated_time, 1, "partition", "offset", batch_id
  FROM assigned WHERE order_id IS NOT NULL AND batch_id IS NOT NULL
),
seen AS (
  SELECT s.batch_id, v.quantity, v.order_status,
         row_number() OVER (PARTITION BY s.batch_id, v.order_id ORDER BY v.updated_time DESC NULLS LAST, v.src DESC, v.p DESC,
                            v.o DESC, v.category DESC NULLS LAST) AS rn
  FROM slices s JOIN versions v ON v.batch_id IS NULL OR v.batch_id <= s.batch_id
)
SELECT batch_id, (SELECT count(*) FROM assigned a WHERE a.batch_id = seen.batch_id) AS messages, count(*) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) FILTER (lower(trim(order_status)) = 'completed') AS completed
FROM seen WHERE rn = 1 GROUP BY batch_id
"""

RECONCILE_ORDER_FILES_SQL = f"""
WITH {FILE_CTES.strip()},
exported AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_time DESC NULLS LAST, modified_at DESC, file_path DESC, pos DESC) AS rn
    FROM file_rows WHERE order_id IS NOT NULL) WHERE rn = 1
)
SELECT e.order_id, e.file_path, e.updated_time AS file_time, t.updated_time AS table_time,
       CASE WHEN t.order_id IS NULL THEN 'missing'
            WHEN coalesce(t.updated_time, '-infinity') < coalesce(e.updated_time, '-infinity') THEN 'behind'
            WHEN coalesce(t.updated_time, '-infinity') > coalesce(e.updated_time, '-infinity') THEN 'ahead'
            WHEN ({', '.join('e.' + c for c in ORDER_COLUMNS.split(', '))}) IS NOT DISTINCT FROM ({', '.join('t.' + c for c in ORDER_COLUMNS.split(', '))}) THEN 'match'
            ELSE 'conflict' END AS finding
FROM exported e LEFT JOIN t ON t.order_id = e.order_id
"""

PARTITION_SKEW_REPORT_SQL = """
WITH per AS (
  SELECT topic, "partition", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, order_id, count(*) AS n
  FROM dec GROUP BY ALL
),
tot AS (SELECT topic, "partition", day, sum(n) AS messages FROM per GROUP BY ALL),
top AS (
  SELECT topic, "partition", day, order_id, n FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", day ORDER BY n DESC, order_id ASC) AS rn
    FROM per WHERE order_id IS NOT NULL) WHERE rn = 1
)
SELECT t.topic, t."partition", t.day, CAST(t.messages AS BIGINT) AS messages, p.order_id AS hottest_order_id,
       COALESCE(p.n, 0) AS hottest_messages, COALESCE(p.n, 0) / t.messages AS hottest_share
FROM tot t LEFT JOIN top p ON p.topic = t.topic AND p."partition" = t."partition" AND p.day = t.day
"""

TRACE_ORDER_MESSAGES_SQL = """
WITH ranked AS (
  SELECT order_id, CAST(NULL AS BIGINT) AS batch_id, updated_time, 0 AS src, -1 AS p, -1 AS o FROM stored_orders
  UNION ALL
  SELECT order_id, batch_id, updated_time, 1, "partition", "offset" FROM assigned
  WHERE batch_id <= (SELECT max(batch_id) FROM batch_commits)
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_time NULLS FIRST, src, p, o) AS age
  FROM ranked WHERE order_id IS NOT NULL
),
states AS (
  SELECT *, max(age) OVER (PARTITION BY order_id ORDER BY batch_id NULLS FIRST
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS held,
         max(age) OVER (PARTITION BY order_id) AS newest
  FROM numbered
),
won AS (SELECT order_id, p, o, src FROM states WHERE age = newest)
SELECT a.topic, a."partition", a."offset", a.order_id, a.batch_id,
       CASE WHEN a.batch_id IS NULL OR c.last IS NULL OR a.batch_id > c.last THEN 'waiting'
            WHEN a.order_id IS NULL THEN 'keyless'
            WHEN s.age = s.newest THEN 'current'
            WHEN s.age = s.held THEN 'replaced' ELSE 'overtaken' END AS outcome,
       CASE WHEN s.age IS NOT NULL AND w.src = 1 THEN w.p END AS winner_partition,
       CASE WHEN s.age IS NOT NULL AND w.src = 1 THEN w.o END AS winner_offset
FROM assigned a CROSS JOIN (SELECT max(batch_id) AS last FROM batch_commits) c
LEFT JOIN states s ON s.src = 1 AND s.p = a."partition" AND s.o = a."offset"
LEFT JOIN won w ON w.order_id = a.order_id
"""

_COUPON = "CASE WHEN json_type(j, '$.coupon') = 'OBJECT' THEN json_extract(j, '$.coupon') END"

ORDER_SCHEMA_MIGRATION_SQL = f"""
WITH won AS (
  SELECT * FROM cand QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY updated_time DESC NULLS LAST, src DESC, p DESC NULLS LAST, o DESC NULLS LAST,
    category DESC NULLS LAST) = 1
),
parsed AS (
  SELECT won.*, d._obj AS j FROM won LEFT JOIN dec_json d ON won.src = 1 AND d."partition" = won.p AND d."offset" = won.o
),
coupons AS (SELECT *, {_COUPON} AS c FROM parsed)
SELECT {ORDER_COLUMNS},
       CASE WHEN json_type(j, '$.channel') <> 'NULL' THEN json_extract_string(j, '$.channel') END AS channel,
       CASE WHEN json_type(c, '$.code') <> 'NULL' THEN json_extract_string(c, '$.code') END AS coupon_code,
       CASE WHEN json_type(c, '$.pct') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(c, '$.pct') AS INTEGER) END AS coupon_pct
FROM coupons
"""

OVERDUE_ORDER_ALERTS_SQL = """
WITH standing AS (
  SELECT * FROM cand WHERE updated_time IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY order_id, updated_time ORDER BY src DESC, p DESC, o DESC, category DESC NULLS LAST) = 1
),
timed AS (
  SELECT order_id, delivery_date, order_status,
         greatest(updated_time, timezone('UTC', CAST(delivery_date + 1 AS TIMESTAMP))) AS overdue_since,
         lead(updated_time) OVER (PARTITION BY order_id ORDER BY updated_time) AS until
  FROM standing
)
SELECT order_id, overdue_since, delivery_date, order_status FROM timed
WHERE delivery_date IS NOT NULL AND (until IS NULL OR overdue_since < until)
  AND coalesce(lower(trim(order_status)) NOT IN ('completed', 'cancelled'), true)
  AND overdue_since <= (SELECT max("timestamp") FROM msgs)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY overdue_since) = 1
"""

# Customer ids are single runs of letters and digits here, so a text names one when it is among its runs.
ERASE_USERS_SQL = r"""
WITH users AS (
  SELECT DISTINCT user_id FROM stored_orders
  WHERE trim(user_id) <> '' AND order_id IN (SELECT order_id FROM order_probes WHERE order_id IS NOT NULL)
),
in_messages AS (
  SELECT DISTINCT "partition", "offset", unnest(regexp_extract_all(raw_value, '[\p{L}\p{Nd}]+')) AS user_id FROM dec_raw
),
in_files AS (SELECT DISTINCT file_path, unnest(regexp_extract_all(content, '[\p{L}\p{Nd}]+')) AS user_id FROM order_files),
m AS (SELECT user_id, count(*) AS n FROM in_messages GROUP BY 1),
f AS (SELECT user_id, count(*) AS n FROM in_files GROUP BY 1),
s AS (SELECT user_id, count(*) AS n FROM stored_orders GROUP BY 1)
SELECT user_id, s.n AS table_rows, coalesce(m.n, 0) AS messages, coalesce(f.n, 0) AS files, 0 AS remaining
FROM users JOIN s USING (user_id) LEFT JOIN m USING (user_id) LEFT JOIN f USING (user_id)
"""

ALSO_BOUGHT_PRODUCTS_SQL = """
WITH bought AS (SELECT DISTINCT user_id, product_id FROM t WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
shared AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS customers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other_product_id) AS INTEGER) AS rank,
       other_product_id, customers
FROM shared QUALIFY rank <= 10
"""

_QUERIES = {
    "also_bought_products": ALSO_BOUGHT_PRODUCTS_SQL,
    "erase_users": ERASE_USERS_SQL,
    "overdue_order_alerts": OVERDUE_ORDER_ALERTS_SQL,
    "order_schema_migration": ORDER_SCHEMA_MIGRATION_SQL,
    "trace_order_messages": TRACE_ORDER_MESSAGES_SQL,
    "partition_skew_report": PARTITION_SKEW_REPORT_SQL,
    "order_table_snapshots": ORDER_TABLE_SNAPSHOTS_SQL,
    "order_stream_continuous": ORDER_STREAM_CONTINUOUS_SQL,
    "reconcile_order_files": RECONCILE_ORDER_FILES_SQL,
    "rejected_files": REJECTED_FILES_SQL,
    "order_file_load": ORDER_FILE_LOAD_SQL,
    "overwrite_partitions": OVERWRITE_PARTITIONS_SQL,
    "decode_orders": DECODE_ORDERS_SQL,
    "source_key_value": SOURCE_KEY_VALUE_SQL,
    "multi_topic_subscribe": MULTI_TOPIC_SUBSCRIBE_SQL,
    "stream_from_start_offsets": STREAM_FROM_START_OFFSETS_SQL,
    "land_raw_messages": LAND_RAW_MESSAGES_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "reject_orders": REJECT_ORDERS_SQL,
    "decode_quality_report": DECODE_QUALITY_REPORT_SQL,
    "unknown_payload_fields": UNKNOWN_PAYLOAD_FIELDS_SQL,
    "offset_gap_report": OFFSET_GAP_REPORT_SQL,
    "partition_offset_summary": PARTITION_OFFSET_SUMMARY_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "busiest_orders": BUSIEST_ORDERS_SQL,
    "batch_sizes": BATCH_SIZES_SQL,
    "batch_latency": BATCH_LATENCY_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "order_stream_resume": ORDER_STREAM_RESUME_SQL,
    "rank_versions": RANK_VERSIONS_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "latest_per_key_per_batch": LATEST_PER_KEY_PER_BATCH_SQL,
    "late_version_arrivals": LATE_VERSION_ARRIVALS_SQL,
    "tied_latest_versions": TIED_LATEST_VERSIONS_SQL,
    "category_moves": CATEGORY_MOVES_SQL,
    "order_version_history": ORDER_VERSION_HISTORY_SQL,
    "status_transition_counts": STATUS_TRANSITION_COUNTS_SQL,
    "user_update_sessions": USER_UPDATE_SESSIONS_SQL,
    "order_status_as_of": ORDER_STATUS_AS_OF_SQL,
    "merge_upsert": MERGE_UPSERT_SQL,
    "order_stream_upsert": MERGE_UPSERT_SQL,
    "merge_replace_partitions": MERGE_REPLACE_PARTITIONS_SQL,
    "order_stream_replace_partitions": ORDER_STREAM_REPLACE_PARTITIONS_SQL,
    "ensure_order_table": TABLE_AS_STORED_SQL,
    "read_order_table": TABLE_AS_STORED_SQL,
    "compact_order_table": TABLE_AS_STORED_SQL,
    "lookup_status": LOOKUP_STATUS_SQL,
    "filter_in_list": FILTER_IN_LIST_SQL,
    "count_orders": COUNT_ORDERS_SQL,
    "integrity_match": INTEGRITY_MATCH_SQL,
    "most_recent_orders": MOST_RECENT_ORDERS_SQL,
    "recent_orders_per_category": RECENT_ORDERS_PER_CATEGORY_SQL,
    "category_summary": CATEGORY_SUMMARY_SQL,
    "duplicate_order_rows": DUPLICATE_ORDER_ROWS_SQL,
    "merge_change_summary": MERGE_CHANGE_SUMMARY_SQL,
    "committed_table_state": COMMITTED_TABLE_STATE_SQL,
    "table_changes_per_batch": TABLE_CHANGES_PER_BATCH_SQL,
    "replace_vs_upsert_diff": REPLACE_VS_UPSERT_DIFF_SQL,
    "order_stream_clean_upsert": ORDER_STREAM_CLEAN_UPSERT_SQL,
    "live_status_counts": LIVE_STATUS_COUNTS_SQL,
    "hourly_updates_stream": HOURLY_UPDATES_STREAM_SQL,
}


def _with_feed(body: str) -> str:
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {FEED_CTES.strip()},\n{body[5:]}"
    return f"WITH {FEED_CTES.strip()}\n{body}"


def oracle_queries() -> dict[str, str]:
    """DuckDB SQL per job name (feed CTEs prepended)."""
    return {name: _with_feed(sql) for name, sql in _QUERIES.items()}
