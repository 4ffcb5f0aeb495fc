select regexp_replace(sku, '^\s+|\s+$', '', 'g') as sku, count(*)::bigint as n_rows
from product_master group by 1 having count(*) > 1
