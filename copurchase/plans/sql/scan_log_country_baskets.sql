with clean as (
  select cast(transaction_id as varchar) as transaction_id,
    coalesce(stock_code, 'Unknown') as stock_code,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as product_name,
    coalesce(quantity, 0) as quantity, date_time, coalesce(sale_price, 0) as sale_price,
    coalesce(customer_id, 'Unknown') as customer_id, coalesce(country, 'Unknown') as country
  from scan_log),
grouped as (
  select *,
    case when (select count(*) from clean) > 20
         then country || '_' || cast(1 + (('0x' || substr(md5('42|' || transaction_id), 1, 8))::bigint % 3) as varchar)
         else country end as transaction_group
  from clean)
select transaction_group as transaction_id, stock_code, product_name, quantity, date_time, sale_price,
       customer_id, country, transaction_id as original_transaction_id, transaction_group
from grouped
