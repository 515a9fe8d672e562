with inc as (
  select distinct cast(transaction_id as varchar) as tid,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as item
  from invoice_lines),
sizes as (select tid, count(*) as x from inc group by tid),
reach as (select item, count(*) as x from inc group by item)
select (select avg(x) from sizes) as mean_basket_size, (select max(x) from sizes) as max_basket_size,
       (select avg(x) from reach) as mean_product_reach
