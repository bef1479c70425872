"""DuckDB statements that state what the batch queries return.

They run over views named after the input tables (``decline_messages``,
``customer_accounts``, ``decline_rules``) with the DuckDB session time zone set
to UTC, and serve as an independent second implementation in tests.  Each
constant is named for the query whose result it computes.
"""

# Shared common table expressions: decoded records, lookups and enriched rows.
_DECODED = r"""
raw AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS txt
  FROM decline_messages
),
typed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
  FROM raw
),
decoded AS (
  SELECT topic, "partition", "offset", txt,
    CASE WHEN json_type(obj, '$.card_no') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(obj, '$.card_no') AS BIGINT) END AS card_no,
    CASE WHEN json_type(obj, '$.account_no') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(obj, '$.account_no') AS BIGINT) END AS account_no,
    CASE WHEN json_type(obj, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(obj, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN json_type(obj, '$.status') = 'VARCHAR' THEN json_extract_string(obj, '$.status') END AS status,
    CASE WHEN json_type(obj, '$.decline_code') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(obj, '$.decline_code') AS INTEGER) END AS decline_code,
    CASE WHEN json_type(obj, '$.merchant_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(obj, '$.merchant_id') AS INTEGER) END AS merchant_id,
    CASE WHEN json_type(obj, '$.time') = 'VARCHAR' THEN json_extract_string(obj, '$.time') END AS time,
    obj
  FROM typed
)"""

_LOOKUPS = r"""
cust AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, name, phone, email, account_type, card_no, account_no,
           row_number() OVER (PARTITION BY account_no ORDER BY id DESC) AS rn
    FROM customer_accounts
    WHERE account_no IS NOT NULL AND account_type IN ('retail', 'VIP', 'corporate')
  ) WHERE rn = 1
),
valid_rules AS (
  SELECT * FROM decline_rules
  WHERE decline_code IS NOT NULL AND account_type IN ('retail', 'VIP', 'corporate')
    AND target IN ('kafka', 'mysql', 'console')
),
routes AS (
  SELECT account_type, decline_code, target, rule_id FROM (
    SELECT *, row_number() OVER (PARTITION BY account_type, decline_code ORDER BY rule_id DESC) AS rn
    FROM valid_rules
  ) WHERE rn = 1
),
reasons AS (
  SELECT decline_code, decline_reason, rule_id FROM (
    SELECT *, row_number() OVER (PARTITION BY decline_code ORDER BY rule_id DESC) AS rn
    FROM valid_rules
  ) WHERE rn = 1
)"""

_ENRICHED = r"""
enriched AS (
  SELECT d.topic, d."partition", d."offset",
    c.id, c.name, c.account_type, c.account_no, c.card_no, c.email, c.phone,
    d.amount, d.merchant_id, d.status, d.decline_code, r.decline_reason, d.time, t.target
  FROM decoded d
  LEFT JOIN cust c ON d.account_no = c.account_no
  LEFT JOIN reasons r ON d.decline_code = r.decline_code
  LEFT JOIN routes t ON c.account_type = t.account_type AND d.decline_code = t.decline_code
)"""

_EVENT_TIME = r"""
timed AS (
  SELECT *, CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
    THEN CAST(try_cast(
      regexp_replace(
        CASE WHEN regexp_matches(time, '(Z|[+-]\d{2}:\d{2})$') THEN time ELSE time || 'Z' END,
        '(\.\d{6})\d+', '\1')
      AS TIMESTAMPTZ) AS TIMESTAMP) END AS event_time
  FROM __SOURCE__
)"""

_WINDOWED = r"""
windowed AS (
  SELECT *, date_trunc('second', event_time) - to_seconds(i) AS wstart
  FROM timed, range(2) g(i)
  WHERE event_time IS NOT NULL
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


def _timed(source: str) -> str:
    return _EVENT_TIME.replace("__SOURCE__", source)


_BOUNDS = (
    "strftime(wstart, '%Y-%m-%d %H:%M:%S') AS start_time, "
    "strftime(wstart + INTERVAL 2 SECOND, '%Y-%m-%d %H:%M:%S') AS end_time"
)

DECODE_TRANSACTIONS_SQL = _with(_DECODED) + (
    'SELECT topic, "partition", "offset", card_no, account_no, amount, status, decline_code, merchant_id, time '
    "FROM decoded"
)

PARSE_EVENT_TIME_SQL = _with(_DECODED, _timed("decoded")) + (
    'SELECT topic, "partition", "offset", time, event_time FROM timed'
)

TRANSACTIONS_FOR_CARD_SQL = DECODE_TRANSACTIONS_SQL + " WHERE card_no = 5100000000000000"

LOAD_CUSTOMER_LOOKUP_SQL = _with(_LOOKUPS) + "SELECT * FROM cust"

LOAD_RULE_ROUTES_SQL = _with(_LOOKUPS) + "SELECT * FROM routes"

LOAD_DECLINE_REASONS_SQL = _with(_LOOKUPS) + "SELECT * FROM reasons"

REJECT_BAD_CUSTOMERS_SQL = """
SELECT id, account_no, account_type,
  CASE WHEN account_no IS NULL THEN 'null_account' ELSE 'bad_account_type' END AS reason
FROM customer_accounts
WHERE account_no IS NULL OR account_type IS NULL OR account_type NOT IN ('retail', 'VIP', 'corporate')
"""

REJECT_BAD_RULES_SQL = """
SELECT rule_id, account_type, target, decline_code, reason FROM (
  SELECT *, CASE
    WHEN decline_code IS NULL THEN 'null_code'
    WHEN account_type IS NULL OR account_type NOT IN ('retail', 'VIP', 'corporate') THEN 'bad_account_type'
    WHEN target IS NULL OR target NOT IN ('kafka', 'mysql', 'console') THEN 'bad_target'
  END AS reason FROM decline_rules
) WHERE reason IS NOT NULL
"""

LOOKUP_CUSTOMER_SQL = _with(_DECODED, _LOOKUPS) + (
    'SELECT d.topic, d."partition", d."offset", d.account_no, c.id AS customer_id, '
    "c.account_type AS customer_account_type, c.card_no AS customer_card_no "
    "FROM decoded d LEFT JOIN cust c ON d.account_no = c.account_no"
)

LOOKUP_DECLINE_REASON_SQL = _with(_DECODED, _LOOKUPS) + (
    'SELECT d.topic, d."partition", d."offset", d.decline_code, r.decline_reason '
    "FROM decoded d LEFT JOIN reasons r ON d.decline_code = r.decline_code"
)

RESOLVE_TARGET_SQL = _with(_DECODED, _LOOKUPS, _ENRICHED) + (
    'SELECT topic, "partition", "offset", account_type, decline_code, target FROM enriched'
)

ENRICH_TRANSACTIONS_SQL = _with(_DECODED, _LOOKUPS, _ENRICHED) + (
    "SELECT id, name, account_type, account_no, card_no, email, phone, amount, merchant_id, status, "
    "decline_code, decline_reason, time, target FROM enriched"
)

_DESTINATION = "CASE WHEN target IN ('kafka', 'mysql', 'console') THEN target ELSE 'unrouted' END"

ROUTE_BY_TARGET_SQL = _with(_DECODED, _LOOKUPS, _ENRICHED) + (
    "SELECT id, name, account_type, account_no, card_no, email, phone, amount, merchant_id, status, "
    f"decline_code, decline_reason, time, target, {_DESTINATION} AS destination FROM enriched"
)

ROUTED_VOLUME_BY_TARGET_SQL = _with(_DECODED, _LOOKUPS, _ENRICHED) + (
    f"SELECT {_DESTINATION} AS destination, count(*) AS rows, sum(amount) AS amount FROM enriched GROUP BY 1"
)

UNKNOWN_ACCOUNT_DECLINES_SQL = _with(_DECODED, _LOOKUPS) + (
    'SELECT d.topic, d."partition", d."offset", d.account_no, d.amount, d.decline_code, d.time '
    "FROM decoded d WHERE d.account_no IS NULL OR d.account_no NOT IN (SELECT account_no FROM cust)"
)

UNKNOWN_CODE_DECLINES_SQL = _with(_DECODED, _LOOKUPS) + (
    'SELECT d.topic, d."partition", d."offset", d.decline_code, d.account_no, d.amount '
    "FROM decoded d LEFT JOIN reasons r ON d.decline_code = r.decline_code WHERE r.decline_reason IS NULL"
)

ASSIGN_SLIDING_WINDOWS_SQL = _with(_DECODED, _timed("decoded"), _WINDOWED) + (
    f'SELECT topic, "partition", "offset", {_BOUNDS} FROM windowed'
)

AMOUNT_BY_ACCOUNT_TYPE_SQL = _with(_DECODED, _LOOKUPS, _ENRICHED, _timed("enriched"), _WINDOWED) + (
    f"SELECT {_BOUNDS}, account_type, sum(amount) AS amount FROM windowed GROUP BY wstart, account_type"
)

AMOUNT_BY_DECLINE_REASON_SQL = _with(_DECODED, _LOOKUPS, _ENRICHED, _timed("enriched"), _WINDOWED) + (
    f"SELECT {_BOUNDS}, decline_reason, sum(amount) AS amount FROM windowed GROUP BY wstart, decline_reason"
)

DECLINES_BY_CODE_WINDOWED_SQL = _with(_DECODED, _LOOKUPS, _ENRICHED, _timed("enriched"), _WINDOWED) + (
    f"SELECT {_BOUNDS}, decline_code, count(*) AS declines, sum(amount) AS amount "
    "FROM windowed GROUP BY wstart, decline_code"
)

DECLINES_BY_CODE_SQL = _with(_DECODED, _LOOKUPS, _ENRICHED) + (
    "SELECT decline_code, count(*) AS declines, sum(amount) AS amount FROM enriched GROUP BY decline_code"
)

QUARANTINE_BAD_MESSAGES_SQL = _with(_DECODED) + r"""
SELECT topic, "partition", "offset", txt AS value, cause FROM (
  SELECT *, CASE
    WHEN txt IS NULL THEN 'null_value'
    WHEN regexp_full_match(txt, '\s*') THEN 'empty'
    WHEN NOT json_valid(txt) THEN 'not_json'
    WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
    WHEN (json_type(obj, '$.card_no') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR try_cast(json_extract_string(obj, '$.card_no') AS BIGINT) IS NULL AND json_type(obj, '$.card_no') <> 'NULL')
      OR (json_type(obj, '$.account_no') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR try_cast(json_extract_string(obj, '$.account_no') AS BIGINT) IS NULL AND json_type(obj, '$.account_no') <> 'NULL')
      OR json_type(obj, '$.amount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      OR json_type(obj, '$.status') NOT IN ('NULL', 'VARCHAR')
      OR (json_type(obj, '$.decline_code') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR try_cast(json_extract_string(obj, '$.decline_code') AS INTEGER) IS NULL AND json_type(obj, '$.decline_code') <> 'NULL')
      OR (json_type(obj, '$.merchant_id') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR try_cast(json_extract_string(obj, '$.merchant_id') AS INTEGER) IS NULL AND json_type(obj, '$.merchant_id') <> 'NULL')
      OR json_type(obj, '$.time') NOT IN ('NULL', 'VARCHAR')
      THEN 'bad_field'
  END AS cause FROM decoded
) WHERE cause IS NOT NULL
"""

# Arrival lag per minute: the broker timestamp is kept next to the decoded time.
_ARRIVALS = r"""
arrivals AS (
  SELECT d.*, m."timestamp" AS arrived FROM decoded d
  JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM decline_messages) m
  USING (topic, "partition", "offset")
)"""

ARRIVAL_LAG_BY_MINUTE_SQL = _with(_DECODED, _ARRIVALS, _timed("arrivals")) + r"""
SELECT strftime(date_trunc('minute', CAST(arrived AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S') AS arrival_minute,
  count(*) AS records,
  count(event_time) AS timed_records,
  count(*) FILTER (WHERE epoch_us(CAST(arrived AS TIMESTAMP)) - epoch_us(event_time) > 60000000) AS late_records,
  max((epoch_us(CAST(arrived AS TIMESTAMP)) - epoch_us(event_time)) / 1000000.0) AS max_lag_seconds
FROM timed GROUP BY 1
"""

DECLINE_HOT_ACCOUNTS_SQL = _with(_DECODED, _ARRIVALS) + r"""
, per_account AS (
  SELECT strftime(date_trunc('hour', CAST(arrived AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S') AS arrival_hour, account_no, count(*) AS records
  FROM arrivals GROUP BY 1, 2
), per_hour AS (
  SELECT arrival_hour, sum(records) AS hour_records FROM per_account GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY arrival_hour ORDER BY records DESC, account_no ASC) AS rank
  FROM per_account WHERE account_no IS NOT NULL
)
SELECT r.arrival_hour, CAST(r.rank AS INTEGER) AS rank, r.account_no, r.records, r.records / h.hour_records AS share
FROM ranked r JOIN per_hour h USING (arrival_hour) WHERE r.rank <= 5
"""

_TIMED = f"WITH {_DECODED}, {_EVENT_TIME.replace('__SOURCE__', 'decoded')}"

CARD_DECLINE_BURSTS_SQL = _TIMED + """
, used AS (
  SELECT card_no, event_time, amount, merchant_id FROM timed
  WHERE lower(trim(status)) = 'declined' AND card_no IS NOT NULL AND event_time IS NOT NULL
), cut AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY card_no ORDER BY event_time) <= INTERVAL 10 MINUTE
    THEN 0 ELSE 1 END AS begins
  FROM used
), runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY card_no ORDER BY event_time) AS run FROM cut
)
SELECT card_no, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS declines,
  sum(amount) AS amount, count(DISTINCT merchant_id) AS merchants
FROM runs GROUP BY card_no, run HAVING count(*) >= 5
"""

DECLINE_SPIKE_ALERTS_SQL = _TIMED + """
, placed AS (
  SELECT decline_code, date_trunc('minute', event_time) AS minute FROM timed WHERE event_time IS NOT NULL
), by_code AS (
  SELECT minute, decline_code, count(*) AS n FROM placed GROUP BY ALL
), by_minute AS (
  SELECT minute, count(*) AS n FROM placed GROUP BY ALL
), compared AS (
  SELECT c.minute, c.decline_code, c.n, m.n AS all_n,
    (SELECT coalesce(sum(b.n), 0) FROM by_code b WHERE b.decline_code IS NOT DISTINCT FROM c.decline_code
      AND b.minute >= c.minute - INTERVAL 60 MINUTE AND b.minute < c.minute) AS before,
    (SELECT coalesce(sum(b.n), 0) FROM by_minute b
      WHERE b.minute >= c.minute - INTERVAL 60 MINUTE AND b.minute < c.minute) AS all_before
  FROM by_code c JOIN by_minute m USING (minute)
)
SELECT strftime(minute, '%Y-%m-%d %H:%M:%S') AS start_time, decline_code, n AS declines, n / all_n AS share,
  before / all_before AS usual_share
FROM compared WHERE n >= 10 AND all_before > 0 AND n * all_before >= 3 * before * all_n
"""


def _rules_up_to(last: int, name: str) -> str:
    return f"""
{name}_valid AS (
  SELECT * FROM decline_rules WHERE rule_id <= {last} AND decline_code IS NOT NULL
    AND account_type IN ('retail', 'VIP', 'corporate') AND target IN ('kafka', 'mysql', 'console')
), {name}_routes AS (
  SELECT account_type, decline_code, arg_max(target, rule_id) AS target FROM {name}_valid GROUP BY ALL
), {name}_reasons AS (
  SELECT decline_code, arg_max_null(decline_reason, rule_id) AS reason FROM {name}_valid GROUP BY ALL
)"""


RULE_CHANGE_IMPACT_SQL = f"WITH {_DECODED}, {_LOOKUPS}, {_rules_up_to(57, 'old')}, {_rules_up_to(2**31 - 1, 'new')}" + """
, pairs AS (
  SELECT c.account_type, d.decline_code, count(*) AS records
  FROM decoded d LEFT JOIN cust c ON d.account_no = c.account_no GROUP BY ALL
)
SELECT p.account_type, p.decline_code, ot.target AS old_target, nt.target AS new_target,
  orr.reason AS old_reason, nr.reason AS new_reason, p.records
FROM pairs p
LEFT JOIN old_routes ot ON p.account_type = ot.account_type AND p.decline_code = ot.decline_code
LEFT JOIN new_routes nt ON p.account_type = nt.account_type AND p.decline_code = nt.decline_code
LEFT JOIN old_reasons orr ON p.decline_code = orr.decline_code
LEFT JOIN new_reasons nr ON p.decline_code = nr.decline_code
WHERE ot.target IS DISTINCT FROM nt.target OR orr.reason IS DISTINCT FROM nr.reason
"""

NOTIFY_CUSTOMERS_OF_DECLINES_SQL = f"WITH {_DECODED}, {_LOOKUPS}" + """
SELECT d.topic, d."partition", d."offset", c.id AS customer_id, d.account_no, d.card_no, d.amount, d.merchant_id, d.time,
  r.decline_reason
FROM decoded d JOIN cust c ON d.account_no = c.account_no JOIN reasons r ON d.decline_code = r.decline_code
WHERE lower(trim(d.status)) = 'declined' AND r.decline_reason IS NOT NULL
"""

MERCHANT_CARD_TESTING_SQL = _TIMED + """
, used AS (
  SELECT merchant_id, card_no, event_time, amount FROM timed
  WHERE lower(trim(status)) = 'declined' AND card_no IS NOT NULL AND merchant_id IS NOT NULL AND event_time IS NOT NULL
), stretches AS (
  SELECT s.merchant_id, s.event_time AS start_time, count(DISTINCT u.card_no) AS cards
  FROM (SELECT DISTINCT merchant_id, event_time FROM used) s JOIN used u
    ON u.merchant_id = s.merchant_id AND u.event_time >= s.event_time AND u.event_time < s.event_time + INTERVAL 10 MINUTE
  GROUP BY ALL
), fullest AS (
  SELECT * FROM stretches WHERE cards >= 5
  QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY cards DESC, start_time) = 1
)
SELECT f.merchant_id, f.start_time, f.cards, count(*) AS declines, sum(u.amount) AS amount
FROM fullest f JOIN used u ON u.merchant_id = f.merchant_id
  AND u.event_time >= f.start_time AND u.event_time < f.start_time + INTERVAL 10 MINUTE
GROUP BY ALL
"""

ACCOUNTS_SHARING_CARDS_SQL = f"WITH RECURSIVE {_DECODED}" + """
, pairs AS (
  SELECT account_no, card_no FROM customer_accounts WHERE account_no IS NOT NULL AND card_no IS NOT NULL
  UNION SELECT account_no, card_no FROM decoded WHERE account_no IS NOT NULL AND card_no IS NOT NULL
), ties AS (
  SELECT DISTINCT a.account_no AS a, b.account_no AS b FROM pairs a JOIN pairs b USING (card_no) WHERE a.account_no <> b.account_no
), reached AS (
  SELECT a, b FROM ties UNION SELECT r.a, t.b FROM reached r JOIN ties t ON r.b = t.a
), rings AS (
  SELECT a AS account_no, min(b) AS group_id FROM reached GROUP BY a
)
SELECT r.account_no, r.group_id, g.accounts, g.cards
FROM rings r JOIN (
  SELECT group_id, count(DISTINCT account_no) AS accounts, count(DISTINCT card_no) AS cards
  FROM rings JOIN pairs USING (account_no) GROUP BY ALL
) g USING (group_id)
"""

DECLINES_RECOVERED_SQL = f"WITH {_DECODED}, {_LOOKUPS}, {_timed('decoded')}" + """
, used AS (
  SELECT card_no, event_time, decline_code, amount, lower(trim(status)) AS status FROM timed
  WHERE card_no IS NOT NULL AND event_time IS NOT NULL
), waits AS (
  SELECT d.decline_code, d.amount, (
    SELECT min(a.event_time) FROM used a WHERE a.status = 'approved' AND a.card_no = d.card_no
      AND a.event_time > d.event_time AND a.event_time <= d.event_time + INTERVAL 60 MINUTE
  ) - d.event_time AS wait
  FROM used d WHERE d.status = 'declined'
)
SELECT r.decline_reason, count(*) AS declines, count(wait) AS recovered, sum(amount) FILTER (wait IS NULL) AS lost_amount,
  avg(epoch_us(wait)) / 1000000 AS mean_wait
FROM waits w LEFT JOIN reasons r ON w.decline_code = r.decline_code GROUP BY ALL
"""

CARD_DECLINE_STATUS_SQL = f"WITH {_DECODED}, {_LOOKUPS}, {_timed('decoded')}" + """
, arrived AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM decline_messages),
used AS (
  SELECT t.*, a."timestamp", lower(trim(status, ' ')) = 'approved' AS works
  FROM timed t JOIN arrived a USING (topic, "partition", "offset")
  WHERE card_no IS NOT NULL AND event_time IS NOT NULL AND lower(trim(status, ' ')) IN ('declined', 'approved')
), approvals AS (
  SELECT card_no, max(event_time) AS last_approval FROM used WHERE works GROUP BY card_no
), declines AS (
  SELECT u.*, count(*) FILTER (last_approval IS NULL OR event_time > last_approval) OVER (PARTITION BY u.card_no) AS declines_since
  FROM used u LEFT JOIN approvals p ON u.card_no = p.card_no WHERE NOT works
  QUALIFY row_number() OVER (
    PARTITION BY u.card_no ORDER BY event_time DESC, "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC
  ) = 1
)
SELECT card_no, event_time AS decline_time, d.decline_code, decline_reason, merchant_id, amount, declines_since
FROM declines d LEFT JOIN reasons r ON d.decline_code = r.decline_code
"""

DROP_PRODUCER_RETRIES_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM decline_messages
), placed AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (
    PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset"
  ) AS since FROM records
)
SELECT topic, "partition", "offset", "timestamp" FROM placed
WHERE value IS NULL OR since IS NULL OR since > INTERVAL 10 SECOND
"""

REPLAY_BY_ARRIVAL_GAP_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS moment FROM decline_messages
), ends AS (
  SELECT topic, unnest([min(moment), max(moment)]) AS moment FROM records GROUP BY topic
), moments AS (
  SELECT topic, "partition", moment FROM records
  UNION SELECT p.topic, p."partition", e.moment FROM (SELECT DISTINCT topic, "partition" FROM records) p JOIN ends e USING (topic)
), gaps AS (
  SELECT topic, "partition", coalesce(lag(moment) OVER (PARTITION BY topic, "partition" ORDER BY moment), moment) AS silence_start, moment AS silence_end
  FROM moments
), longest AS (
  SELECT * FROM gaps
  QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY silence_end - silence_start DESC, silence_start) = 1
)
SELECT topic, "partition", silence_start, silence_end, epoch_us(silence_end - silence_start) / 1000000 AS silence_seconds,
  (SELECT count(*) FROM records r WHERE r.topic = g.topic AND r.moment > silence_start AND r.moment < silence_end) AS other_records
FROM longest g
"""

# Query name -> statement, for test drivers.
BY_QUERY = {
    "decode_transactions": DECODE_TRANSACTIONS_SQL,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES_SQL,
    "parse_event_time": PARSE_EVENT_TIME_SQL,
    "transactions_for_card": TRANSACTIONS_FOR_CARD_SQL,
    "load_customer_lookup": LOAD_CUSTOMER_LOOKUP_SQL,
    "reject_bad_customers": REJECT_BAD_CUSTOMERS_SQL,
    "load_rule_routes": LOAD_RULE_ROUTES_SQL,
    "load_decline_reasons": LOAD_DECLINE_REASONS_SQL,
    "reject_bad_rules": REJECT_BAD_RULES_SQL,
    "lookup_customer": LOOKUP_CUSTOMER_SQL,
    "lookup_decline_reason": LOOKUP_DECLINE_REASON_SQL,
    "resolve_target": RESOLVE_TARGET_SQL,
    "enrich_transactions": ENRICH_TRANSACTIONS_SQL,
    "route_by_target": ROUTE_BY_TARGET_SQL,
    "routed_volume_by_target": ROUTED_VOLUME_BY_TARGET_SQL,
    "unknown_account_declines": UNKNOWN_ACCOUNT_DECLINES_SQL,
    "unknown_code_declines": UNKNOWN_CODE_DECLINES_SQL,
    "assign_sliding_windows": ASSIGN_SLIDING_WINDOWS_SQL,
    "amount_by_account_type": AMOUNT_BY_ACCOUNT_TYPE_SQL,
    "amount_by_decline_reason": AMOUNT_BY_DECLINE_REASON_SQL,
    "declines_by_code": DECLINES_BY_CODE_SQL,
    "declines_by_code_windowed": DECLINES_BY_CODE_WINDOWED_SQL,
    "arrival_lag_by_minute": ARRIVAL_LAG_BY_MINUTE_SQL,
    "decline_hot_accounts": DECLINE_HOT_ACCOUNTS_SQL,
    "card_decline_bursts": CARD_DECLINE_BURSTS_SQL,
    "decline_spike_alerts": DECLINE_SPIKE_ALERTS_SQL,
    "rule_change_impact": RULE_CHANGE_IMPACT_SQL,
    "merchant_card_testing": MERCHANT_CARD_TESTING_SQL,
    "accounts_sharing_cards": ACCOUNTS_SHARING_CARDS_SQL,
    "declines_recovered": DECLINES_RECOVERED_SQL,
    "replay_by_arrival_gap": REPLAY_BY_ARRIVAL_GAP_SQL,
    "drop_producer_retries": DROP_PRODUCER_RETRIES_SQL,
}
