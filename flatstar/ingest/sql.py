"""Independent DuckDB SQL implementations of the import jobs. Tests compare each job with its reference query."""

_FIELDS = (
    "price price_per_meter offer_type floor area rooms offer_type_of_building market city_name voivodeship "
    "month year population longitude latitude"
).split()
_TEXT_FIELDS = [
    "offer_type",
    "offer_type_of_building",
    "market",
    "city_name",
    "voivodeship",
    "month",
]
_NUMERIC_FIELDS = [field for field in _FIELDS if field not in _TEXT_FIELDS]
_INTEGER_TYPES = {
    "floor": "UTINYINT",
    "rooms": "UTINYINT",
    "year": "SMALLINT",
    "population": "INT",
}
_OPTIONAL = ["floor", "area", "offer_type_of_building"]
_SAMPLED = (
    "price price_per_meter rooms year population longitude latitude offer_type market city_name voivodeship"
).split()

_PADDING = r"^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_COLUMNS = ", ".join(_FIELDS)


def _render_per_field(template: str, fields: list[str] = _FIELDS) -> str:
    return ", ".join(template.replace("@", field) for field in fields)


def _split_fields_sql(record: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {record}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell))"""


def _cast_field_sql(field: str) -> str:
    if field in _TEXT_FIELDS:
        return f"left(nullif(t_{field}, ''), 50)"
    if field in _INTEGER_TYPES:
        storage_type = "INT" if field == "population" else "SMALLINT"
        return f"try_cast(trunc(n_{field}) AS {_INTEGER_TYPES[field]})::{storage_type}"
    return f"if(isfinite(n_{field}), n_{field}, NULL)"


def _unparsable(field: str) -> str:
    overrides = {"floor": "isinf(n_floor)", "rooms": "rooms IS NULL"}
    if field in ("area", "offer_type_of_building", "month"):
        return "false"
    default = (
        f"t_{field} = ''"
        if field in _TEXT_FIELDS
        else f"isfinite(n_{field}) IS NOT TRUE"
    )
    return overrides.get(field, default)


def checked_records(relation: str) -> str:
    """Build CTEs ending in `checked`: the rows of `relation` with typed fields and validation results."""
    number_template = f"if(regexp_full_match(replace(t_@, ',', '.'), '{_DECIMAL}|[+-]?(?i:inf|infinity)'), "
    number_template += "try_cast(replace(t_@, ',', '.') AS DOUBLE), NULL) AS n_@"
    trim_template = f"regexp_replace(coalesce(@, ''), '{_PADDING}', '', 'g') AS t_@"
    failures = ", ".join(
        f"if({_unparsable(field)}, ['{field}', t_{field}], NULL)" for field in _FIELDS
    )
    return f"""
    trimmed AS (SELECT * EXCLUDE ({_COLUMNS}), {_render_per_field(trim_template)} FROM {relation}),
    numbered AS (SELECT *, {_render_per_field(number_template, _NUMERIC_FIELDS)} FROM trimmed),
    typed AS (SELECT *, {", ".join(f"{_cast_field_sql(field)} AS {field}" for field in _FIELDS)} FROM numbered),
    judged AS (SELECT *, list_filter([{failures}], lambda pair: pair IS NOT NULL) AS failures FROM typed),
    checked AS (
        SELECT *, CASE WHEN len(failures) > 0 THEN 'parse'
                       WHEN month IS NULL OR year IS NULL OR population IS NULL THEN 'constraint' END AS stage
        FROM judged
    )"""


_CELL = (
    "nullif(cells[len(names) + 1 - list_position(list_reverse(names), '@')], '') AS @"
)

# CTEs ending in `scanned`: the records of all export files.
SCANNED_RECORDS = rf"""
    texts AS (
        SELECT file_id, regexp_extract_all(
            regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
        FROM export_files
    ),
    listed AS (
        SELECT file_id, records[1] AS header, unnest(records) AS record,
               generate_subscripts(records, 1) AS record_no
        FROM texts
    ),
    split AS (SELECT file_id, record_no, {_split_fields_sql("header")} AS names, {_split_fields_sql("record")} AS cells FROM listed),
    scanned AS (SELECT file_id, record_no, {_render_per_field(_CELL)} FROM split WHERE record_no > 1)"""

CSV_SCAN_RECORDS = f"WITH {SCANNED_RECORDS} SELECT * FROM scanned"

IMPORT_OFFER_FILES = f"""
WITH {SCANNED_RECORDS}, {checked_records("scanned")}
SELECT file_id, record_no, {_COLUMNS} FROM checked WHERE stage IS NULL
"""

EXPORT_LAYOUT_CHECK = rf"""
WITH headers AS (
    SELECT file_id, regexp_extract(regexp_replace(content, '^\x{{FEFF}}', ''), '[^\r\n]+') AS header
    FROM export_files
),
named AS (SELECT file_id, if(header <> '', {_split_fields_sql("header")}, []) AS names, {_FIELDS} AS usual FROM headers),
compared AS (
    SELECT *, list_filter(usual, lambda name: NOT list_contains(names, name)) AS missing,
           list_filter(names, lambda name: NOT list_contains(usual, name)) AS extra
    FROM named
)
SELECT file_id, coalesce(array_to_string(missing, ','), '') AS missing_fields,
       coalesce(array_to_string(extra, ','), '') AS extra_fields, names = usual AS is_standard,
       list_has_all({_OPTIONAL}, missing) AS is_importable
FROM compared
"""


def _strictly_valid(position: int, field: str) -> str:
    cell = f"cells[{position}]"
    if field in _TEXT_FIELDS:
        predicate = f"length({cell}) BETWEEN 1 AND 50"
    elif field in _INTEGER_TYPES:
        predicate = f"{cell} SIMILAR TO '[+-]?[0-9]+' AND try_cast({cell} AS {_INTEGER_TYPES[field]}) IS NOT NULL"
    else:
        predicate = (
            f"{cell} SIMILAR TO '{_DECIMAL}' AND isfinite(try_cast({cell} AS DOUBLE))"
        )
    return f"({predicate} OR {cell} = '')" if field in _OPTIONAL else predicate


_IS_LOADABLE = " AND ".join(
    _strictly_valid(position, field) for position, field in enumerate(_FIELDS, 1)
)

BULK_LOAD_OFFER_FILES = rf"""
WITH lines AS (
    SELECT file_id, regexp_replace(unnest(string_split(content, chr(10))[2:]), '\r$', '') AS line
    FROM export_files
),
split AS (SELECT file_id, string_split(line, ',') AS cells FROM lines WHERE line <> ''),
judged AS (SELECT *, len(cells) = 15 AND {_IS_LOADABLE} AS loads FROM split)
SELECT file_id, count(*) FILTER (loads) AS loaded, count(*) FILTER (NOT loads) AS refused,
       sum(try_cast(cells[1] AS DOUBLE)) FILTER (loads) AS price_sum
FROM export_files LEFT JOIN judged USING (file_id)
GROUP BY file_id
"""

PARSE_OFFER_RECORDS = f"""
WITH {checked_records("raw_offers")}
SELECT batch_id, record_no, {_COLUMNS}, stage IS NULL AS accepted FROM checked
"""

REJECT_QUARANTINE = f"""
WITH {checked_records("raw_offers")}
SELECT batch_id, record_no, stage,
       if(stage = 'parse', array_to_string([pair[1] FOR pair IN failures], ','),
          concat_ws(',', if(month IS NULL, 'month', NULL), if(year IS NULL, 'year', NULL),
                    if(population IS NULL, 'population', NULL))) AS failed_fields,
       if(stage = 'parse', array_to_string(
           [format('  {{}}: Missing or invalid (raw value: ''{{}}'')', pair[1], pair[2]) FOR pair IN failures],
           chr(10)), NULL) AS reasons
FROM checked
WHERE stage IS NOT NULL
"""

IMPORT_SUMMARY = f"""
WITH {checked_records("raw_offers")}
SELECT batch_id, count(*) FILTER (stage IS NULL) AS inserted,
       count(*) FILTER (stage = 'parse') AS parse_rejected,
       count(*) FILTER (stage = 'constraint') AS constraint_rejected, count(*) AS total
FROM checked
GROUP BY ROLLUP (batch_id)
"""

_DISPLAY_TEMPLATE = "'@: ' || if(t_@ = '', '[EMPTY]', left(t_@, 100) || if(length(t_@) > 100, '...', ''))"

REJECT_SAMPLE = f"""
WITH {checked_records("raw_offers")}
SELECT DISTINCT batch_id, record_no, concat_ws(chr(10), {_render_per_field(_DISPLAY_TEMPLATE, _SAMPLED)}) AS raw_values
FROM checked
WHERE stage = 'parse'
QUALIFY dense_rank() OVER (PARTITION BY batch_id ORDER BY record_no) <= 20
"""

_FIELD_VALUES = " UNION ALL ".join(
    f"SELECT '{field}' AS field, t_{field} AS text, {'NULL' if field in _TEXT_FIELDS else f'n_{field}'} AS number, "
    f"{field} IS NULL AS is_lost FROM checked"
    for field in _FIELDS
)

FIELD_LOSS_PROFILE = f"""
WITH {checked_records("raw_offers")},
fates AS (
    SELECT field, CASE WHEN text = '' THEN 'empty'
                       WHEN list_contains({_TEXT_FIELDS}, field) THEN if(length(text) > 50, 'cut', 'good')
                       WHEN isfinite(number) IS NOT TRUE THEN 'unreadable'
                       WHEN is_lost THEN 'out_of_range' ELSE 'good' END AS fate
    FROM ({_FIELD_VALUES})
)
SELECT field, {_render_per_field("count(*) FILTER (fate = '@') AS @", ["empty", "cut", "unreadable", "out_of_range", "good"])}
FROM (SELECT unnest({_FIELDS}) AS field) LEFT JOIN fates USING (field)
GROUP BY field
"""
