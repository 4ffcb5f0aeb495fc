with cspend as (
  select ppg_item, year, channel, spend from (
    unpivot (select ppg_item, year(week_start)::integer as year,
      coalesce(sum(tv_national), 0) as tv, coalesce(sum(radio), 0) as radio, coalesce(sum(social_paid), 0) as social, coalesce(sum(display), 0) as display, coalesce(sum(search), 0) as search
      from media_spend group by 1, 2)
    on tv, radio, social, display, search into name channel value spend)
)
select * from cspend
