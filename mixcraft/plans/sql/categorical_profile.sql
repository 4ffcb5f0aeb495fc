with l as (select "column", value from (select * from (select * from product_master) unpivot include nulls (value for "column" in (sku, inventory_id, manufacturer, brand, model_family, ext_model_family, line, technology, platforms, functional_status, condition, ext_grade, color, ext_color, memory_size, ext_memory_size, business_unit, source_channel, gp)))),
c as (select "column", value, count(*) as n from l group by 1, 2),
p as (
  select "column", sum(n) as rows, coalesce(sum(n) filter (where value is null), 0) as n_missing, count(*) as n_levels,
    max(n) filter (where value is not null) as mode_count
  from c group by 1
),
m as (select c."column", list(value order by value) as modes from c join p using ("column")
      where value is not null and n = p.mode_count group by 1)
select p."column", n_missing::bigint as n_missing, n_missing / rows as missing_frac, n_levels::bigint as n_levels,
  coalesce(m.modes, []::varchar[]) as modes, mode_count::bigint as mode_count
from p left join m using ("column")
