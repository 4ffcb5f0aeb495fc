with panel as (
  select ppg_item, week_start, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
),
weeks as (select ppg_item, week_start from panel union select ppg_item, week_start from media_spend),
long as (
  select w.*, 'tv' as channel, coalesce(p.tv > 0, false) as x, coalesce(s.tv_national > 0, false) as d, s.tv_national as spend, p.ppg_item is null as unseen
  from weeks w left join panel p using (ppg_item, week_start) left join media_spend s using (ppg_item, week_start)
  union all
  select w.*, 'radio' as channel, coalesce(p.radio > 0, false) as x, coalesce(s.radio > 0, false) as d, s.radio as spend, p.ppg_item is null as unseen
  from weeks w left join panel p using (ppg_item, week_start) left join media_spend s using (ppg_item, week_start)
  union all
  select w.*, 'social' as channel, coalesce(p.social > 0, false) as x, coalesce(s.social_paid > 0, false) as d, s.social_paid as spend, p.ppg_item is null as unseen
  from weeks w left join panel p using (ppg_item, week_start) left join media_spend s using (ppg_item, week_start)
  union all
  select w.*, 'display' as channel, coalesce(p.display > 0, false) as x, coalesce(s.display > 0, false) as d, s.display as spend, p.ppg_item is null as unseen
  from weeks w left join panel p using (ppg_item, week_start) left join media_spend s using (ppg_item, week_start)
  union all
  select w.*, 'search' as channel, coalesce(p.search > 0, false) as x, coalesce(s.search > 0, false) as d, s.search as spend, p.ppg_item is null as unseen
  from weeks w left join panel p using (ppg_item, week_start) left join media_spend s using (ppg_item, week_start)
)
select ppg_item, channel, count(*) filter (x and d) as weeks_both, count(*) filter (x and not d) as weeks_exposure_only,
  count(*) filter (d and not x) as weeks_spend_only, count(*) filter (not x and not d) as weeks_neither,
  count(*) filter (unseen) as weeks_no_panel_row, coalesce(sum(spend) filter (d and not x), 0) as unmatched_spend
from long group by ppg_item, channel
