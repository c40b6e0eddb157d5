"""SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Iterable

from lotledger.schemas import DIMENSIONS, HEADER_NAMES, KEYS, SALES, Dimension

SALE_COLUMNS = ", ".join(SALES.names)
KEY_COLUMNS = ", ".join(KEYS)
IS_VALID_DATE_ID = "coalesce(regexp_full_match(date_id, 'DT[0-9]{5}'), false)"
DAY_NUMBER = "try_cast(date_id[3:] AS INTEGER)"
CATEGORY = "CASE WHEN model_id IS NOT NULL THEN split_part(model_id, '-', 1) END"
PRICE = "(revenue::DOUBLE / nullif(units_sold, 0))"
HAS_PRICE = "revenue > 0 AND units_sold > 0"
WATERMARK = "(SELECT max(last_load) FROM water_table)"
SALE_DATE = """CASE WHEN sale_year BETWEEN 2000 AND 2099 AND sale_month BETWEEN 1 AND 12
    AND sale_day BETWEEN 1 AND 31
    THEN try_cast(sale_year || '-' || sale_month || '-' || sale_day AS DATE) END"""

WINDOW_ROWS = f"""(SELECT {SALE_COLUMNS} FROM source_car_data
    WHERE {IS_VALID_DATE_ID} AND date_id > coalesce({WATERMARK}, ''))"""
LOADED_BRONZE = f"(SELECT {SALE_COLUMNS} FROM bronze_rawdata UNION ALL {WINDOW_ROWS})"
STORED_STAR = "stored_factsales" + "".join(
    f" LEFT JOIN stored_{dimension.table} USING ({dimension.key})"
    for dimension in DIMENSIONS
)

_FIELD_PATTERN = r'"(?:[^"\\]|\\.)*"|[^",][^,]*|'
_NAMED_FIELDS = ", ".join(
    f"fields[list_position(header, '{header}')] AS {name}"
    for name, header in HEADER_NAMES.items()
)
_TYPES = {field.name: field.dataType.simpleString() for field in SALES}
_BAD_NUMBER = " OR ".join(
    f"(NOT regexp_full_match({name}, '[+-]?[0-9]+')"
    f" OR {name} IS NOT NULL AND try_cast({name} AS {dtype}) IS NULL)"
    for name, dtype in _TYPES.items()
    if dtype != "string"
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in _TYPES.items()
)

LATEST_CORRECTED_LINES = """(SELECT file_name, line_no, arg_max(line_text, correction_id) AS line_text
    FROM corrected_lines GROUP BY ALL)"""
MIN_SURROGATE_KEYS = ", ".join(
    f"(SELECT min({d.key}) FROM stored_{d.table} d WHERE d.{d.id} = s.{d.id}) AS {d.key}"
    for d in DIMENSIONS
)


def data_lines_sql(relation: str) -> str:
    """Build SQL that parses non-blank data lines, adding a rejection reason (null if valid)."""
    return rf"""(
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
        FROM {relation}),
    ended AS (
        SELECT *, regexp_replace(if(place = 1, ltrim(line_text, chr(65279)), line_text),
            '\r$', '') || ',' AS body
        FROM placed),
    cut AS (
        SELECT *, CASE WHEN regexp_full_match(body, '(?s)(?:(?:{_FIELD_PATTERN}),)+') THEN [
            nullif(CASE WHEN f[1] = '"' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g')
                        ELSE f END, '')
            FOR f IN regexp_extract_all(body, '(?s)({_FIELD_PATTERN}),', 1)] END AS fields
        FROM ended),
    headed AS (
        SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY place) AS header FROM cut),
    named AS (SELECT *, {_NAMED_FIELDS} FROM headed WHERE place > 1 AND body <> ',')
    SELECT file_name, line_no, line_text, {_TYPED_COLUMNS},
        fields[list_position(header, 'Product_Name')] AS product_name, CASE
        WHEN header IS NULL OR NOT list_has_all(header, {list(HEADER_NAMES.values())}) THEN 'header'
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN {_BAD_NUMBER} THEN 'number'
        WHEN greatest(length(branch_id), length(dealer_id), length(model_id), length(date_id)) > 200
          OR greatest(length(branchname), length(dealername)) > 2000 THEN 'length' END AS reason
    FROM named)"""


DATA_LINES = data_lines_sql("csv_lines")


def silver_sql(relation: str) -> str:
    """Build SQL that transforms a sales relation into silver rows."""
    return f"""SELECT * REPLACE (units_sold::VARCHAR AS units_sold),
        {CATEGORY} AS model_catogery, {PRICE} AS revperunit FROM {relation}"""


def members_sql(dimension: Dimension, relation: str) -> str:
    """Build SQL that selects each member's ID and latest attribute from a sales relation."""
    attribute = dimension.attribute or "NULL::VARCHAR"
    return f"""(SELECT {dimension.id} AS member_id, {attribute} AS attribute
        FROM ({silver_sql(relation)}) WHERE {dimension.id} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {dimension.id}
            ORDER BY date_id DESC NULLS LAST, {attribute} DESC NULLS LAST) = 1)"""


def merged_dimension_sql(dimension: Dimension, relation: str) -> str:
    """Build SQL for a stored dimension upserted from a sales relation, with ``previous_key``."""
    key = dimension.key
    id_col = dimension.id
    table = f"stored_{dimension.table}"
    attribute = dimension.attribute
    attr_sql = (
        f"if(member_id IS NULL, {attribute}, attribute) AS {attribute},"
        if attribute
        else ""
    )
    return f"""SELECT
            coalesce({key}, (SELECT greatest(max({key}), 0) FROM {table})
                + row_number() OVER (PARTITION BY {key} ORDER BY member_id)) AS {key},
            coalesce({id_col}, member_id) AS {id_col}, {attr_sql} {table}.{key} AS previous_key
        FROM {table} FULL JOIN {members_sql(dimension, relation)} ON {id_col} = member_id"""


_MERGED_MEMBERS = " ".join(
    f"""LEFT JOIN (FROM ({merged_dimension_sql(d, "sales")})
        QUALIFY {d.key} = min({d.key}) OVER (PARTITION BY {d.id})) {d.name} USING ({d.id})"""
    for d in DIMENSIONS
)
# Denormalized facts after refreshing the dimension and fact tables from a relation named "sales".
SALES_STAR = f"""
    SELECT branch_id, branch.branchname, dealer_id, dealer.dealername, model_id, model_catogery,
        date_id, revenue, units_sold::VARCHAR AS units_sold, {PRICE} AS revperunit, {KEY_COLUMNS}
    FROM sales {_MERGED_MEMBERS}"""


def union_dimensions_sql(
    template: str, dimensions: Iterable[Dimension] = DIMENSIONS
) -> str:
    """Render a SQL template's ``<...>`` placeholders for each dimension and union the results."""

    def render_template(dimension: Dimension) -> str:
        return (
            template.replace("<name>", f"'{dimension.name}'")
            .replace("<id>", dimension.id)
            .replace("<key>", dimension.key)
            .replace("<attribute>", dimension.attribute or "NULL::VARCHAR")
            .replace("<stored>", f"stored_{dimension.table}")
            .replace("<members>", members_sql(dimension, "bronze_rawdata"))
        )

    return " UNION ALL ".join(
        f"({render_template(dimension)})" for dimension in dimensions
    )
