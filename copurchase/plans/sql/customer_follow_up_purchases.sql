with visits as (select transaction_id, min(date_time) as bought from invoice_lines group by transaction_id),
purchases as (
  select distinct customer_id as customer, bought,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as item
  from invoice_lines join visits using (transaction_id) where customer_id is not null),
total as (select count(distinct customer) as n from purchases),
firsts as (select customer, item, min(bought) as since from purchases group by all),
buyers as (select item, count(*) as n_buyers from firsts group by item),
popular as (select item from buyers where n_buyers * 100 >= (select n from total)),
followed as (
  select f.customer, f.item, p.item as next_item, min(date_diff('microsecond', since, bought)) / 86400e6 as days
  from (select * from firsts semi join popular using (item)) f
  join (select * from purchases semi join popular using (item)) p on f.customer = p.customer and bought > since
  group by all),
pairs as (select item, next_item, count(*) as n_customers, median(days) as median_days from followed group by all)
select p.item, next_item, n_customers, n_customers / a.n_buyers as confidence,
  n_customers / a.n_buyers * n / b.n_buyers as lift, median_days
from pairs p join buyers a on a.item = p.item join buyers b on b.item = next_item, total
where n_customers * 100 >= n and n_customers / a.n_buyers >= 0.1
