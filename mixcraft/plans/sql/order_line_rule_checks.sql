with r as (
  select
    quantity is not null and unit_cost is not null and not coalesce(unit_cost::varchar = 'nan', false) and selling_cost is not null and not coalesce(selling_cost::varchar = 'nan', false) as ce,
    round_even(quantity * unit_cost, 0) = round_even(selling_cost, 0) as co,
    quantity is not null and unit_price is not null and not coalesce(unit_price::varchar = 'nan', false) and selling_price is not null and not coalesce(selling_price::varchar = 'nan', false) as pe,
    round_even(quantity * unit_price, 0) = round_even(selling_price, 0) as po,
    ledger_date is not null as de,
    coalesce((regexp_full_match(ledger_date, '\d{2}/\d{2}/\d{4}') and try_strptime(ledger_date, '%d/%m/%Y') is not null), false) as d_ok
  from order_lines
),
c as (
  select 'cost_rule' as rule, count(*) filter (where ce) as e, count(*) filter (where ce and not co) as f from r
  union all select 'price_rule', count(*) filter (where pe), count(*) filter (where pe and not po) from r
  union all select 'date_rule', count(*) filter (where de), count(*) filter (where de and not d_ok) from r
)
select rule, e::bigint as n_evaluated, f::bigint as n_failed,
  case when e = 0 then null else 100.0 * f / e end as failed_pct, f = 0 as passed
from c
