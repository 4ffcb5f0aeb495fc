with p as (select distinct regexp_replace(sku, '^\s+|\s+$', '', 'g') as s from product_master where sku is not null),
l as (select regexp_replace(sku, '^\s+|\s+$', '', 'g') as s from order_lines)
select count(*)::bigint as n_lines,
  count(*) filter (where p.s is null)::bigint as n_orphan_lines,
  100.0 * count(*) filter (where p.s is null) / count(*) as orphan_pct,
  count(distinct l.s) filter (where p.s is null)::bigint as n_orphan_skus
from l left join p on l.s = p.s
