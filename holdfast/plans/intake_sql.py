"""DuckDB SQL for the ingestion, request validation and request scoring queries."""

from holdfast.plans.shared_sql import (
    ACTION_EXPR,
    FILL_VALUES_CTES,
    RISK_LEVEL_EXPR,
    SCORED_CTES,
)
from holdfast.schema import CUSTOMER_TYPES, FEATURE_TYPES

_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _pivot_columns_sql(column_types: dict[str, str]) -> str:
    """Build the aggregate expressions that pivot (``feature``, ``text``, ``number``) rows into typed columns."""
    value_exprs = {
        "string": "text",
        "bigint": "try_cast(number as bigint)",
        "double": "number",
    }
    return ", ".join(
        f"max({value_exprs[dtype]}) filter (feature = '{name}') as {name}"
        for name, dtype in column_types.items()
    )


INGEST_CUSTOMER_EXPORTS = f"""
with lines as (
    select line_id, regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1) as fields
    from export_lines where line_no > 1 and regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{31}}')),
fields as (
    select line_id, unnest({list(CUSTOMER_TYPES)}) as feature, unnest({list(CUSTOMER_TYPES.values())}) as kind,
        unnest([if(field like '"%', replace(field[2:-2], '""', '"'), field) for field in fields]) as field
    from lines),
cells as (
    select *,
        if(field in ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan'), null, field)
            as text,
        if(regexp_full_match(trim(text, ' '), {_DECIMAL_PATTERN}), try_cast(text as double), null) as number
    from fields)
select line_id, {_pivot_columns_sql(CUSTOMER_TYPES)} from cells group by line_id
having customer_id is not null and churn in (0, 1) and bool_and(kind = 'string' or text is null
    or coalesce(isfinite(number) and (kind = 'double' or try_cast(number as bigint) = number), false))"""

_JSON_FIELDS_CTES = f"""bodies as (
    select distinct request_id, if(json_valid(body), if(json_type(body) = 'OBJECT', body, null), null) as body
    from predict_requests),
top as (
    select request_id, key, arg_max_null(value, id) as value, arg_max(type, id) as type
    from bodies, json_each(body) group by all),
requests as (
    select request_id, body, customer.type as customer_type,
        if(customer.type = 'OBJECT', customer.value, null) as customer,
        nullif(model.type, 'NULL') as model_type, if(model_type is null, 'final', model.value ->> '$') as bundle,
        model_type is null or (model_type = 'VARCHAR'
            and (model.value ->> '$') in (select bundle from model_bundles where bundle != 'final')) as model_known
    from bodies
        left join (from top where key = 'customer') as customer using (request_id)
        left join (from top where key = 'model_name') as model using (request_id)),
members as (
    select request_id, key as feature, arg_max_null(value, id) ->> '$' as text, arg_max(type, id) as type
    from requests, json_each(customer) group by all),
cells as (
    select *, try_cast(text as double) as parsed,
        if(regexp_full_match(text, {_DECIMAL_PATTERN}) and isfinite(parsed), parsed, null) as number
    from (select request_id, unnest({list(FEATURE_TYPES)}) as feature from requests where customer is not null)
        join feature_catalog using (feature) left join members using (request_id, feature))"""

# The last two CTEs are ``validated`` (status per request) and ``records`` (valid requests only).
VALIDATED_CTES = f"""{_JSON_FIELDS_CTES}, faults as (
    select request_id, unnest([
        case when body is null then 'body:type' when customer_type is null then 'customer:absent'
            when customer is null then 'customer:type' end,
        if(model_type != 'VARCHAR', 'model_name:type', null)]) as fault
    from requests
    union select request_id, key || ':extra' from top where key not in ('customer', 'model_name')
    union select request_id, feature || ':extra' from members anti join feature_catalog using (feature)
    union select request_id, feature || case when type is null then ':absent'
        when kind = 'text' then if(type = 'VARCHAR', null, ':type')
        when number is null or (kind = 'integer' and number != floor(number)) then ':type'
        when kind = 'integer' and type = 'VARCHAR' and text ilike '%e%' then ':type'
        when number < min_allowed or number > max_allowed then ':range' end
    from cells),
validated as (
    select request_id, bundle, coalesce(string_agg(fault, ',' order by fault), '') as violations,
        case when violations != '' then 'invalid' when model_known then 'valid' else 'unknown_model' end as status
    from requests join faults using (request_id) group by request_id, bundle, model_known),
records as (
    select request_id as id, bundle, {_pivot_columns_sql(FEATURE_TYPES)}
    from cells join validated using (request_id) where status = 'valid' group by all)"""

RESPONSE_COLUMNS = f"""model_name, model_label, threshold, p as churn_probability, (p >= threshold)::int as predicted_class,
    if(p is null, null, {RISK_LEVEL_EXPR}) as risk_level, monthly_fee * p as expected_monthly_loss,
    total_revenue * p as expected_revenue_at_risk, if(p is null, null, {ACTION_EXPR}) as recommended_action"""

_COERCED_CTES = f"""{_JSON_FIELDS_CTES}, {FILL_VALUES_CTES}, completed as (
    select request_id, feature, kind, coalesce(type, 'NULL') = 'NULL' as missing,
        if(missing, modes.fill, if(type in ('VARCHAR', 'BIGINT', 'UBIGINT'), text, null)) as text,
        if(missing, medians.fill, number) as exact, if(kind = 'integer', round_even(exact, 0), exact) as number
    from cells left join medians using (feature) left join modes using (feature)),
coerced as (
    select request_id, {_pivot_columns_sql(FEATURE_TYPES)}, (count(*) filter (missing))::int as defaulted
    from completed group by request_id
    having bool_and(missing or case kind when 'text' then text is not null when 'real' then number is not null
        else try_cast(number as bigint) is not null end))"""

VALIDATE_REQUESTS = (
    f"with {VALIDATED_CTES} select request_id, status, violations from validated"
)

COERCE_RECORDS = f"with {_COERCED_CTES} from coerced"

SCORE_RECORDS = f"""
with recursive {_COERCED_CTES},
records as (
    select request_id as id, bundle, coerced.* exclude (request_id)
    from coerced join requests using (request_id) where model_known),
{SCORED_CTES}
select request_id, if(id is null, 'unknown_model', 'scored') as status, {RESPONSE_COLUMNS}
from (select request_id from coerced) left join scored on id = request_id"""
