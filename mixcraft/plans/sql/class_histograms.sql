with d as (select l.doc_id, l.quality, x.n_chars, x.lang, x.source from labels l join documents x using (doc_id) where x.n_chars is not null),
st as (select min(n_chars) as lo, max(n_chars) as hi, (max(n_chars) - min(n_chars)) / 20.0 as w from d),
b as (select quality, case when w = 0 then 1 else least(floor((n_chars - lo) / w), 19) + 1 end as bin, lo, w from d, st)
select quality, bin::integer as bin, lo + (bin - 1) * w as bin_low, lo + (bin - 1) * w + w as bin_high, count(*)::bigint as n
from b group by quality, bin, lo, w
