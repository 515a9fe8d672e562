with codes as (
  select upper(trim(stock_code)) as code, any_value(c) as entry from product_catalog c
  where stock_code is not null group by 1 having count(*) = 1),
names as (
  select upper(trim(product_name)) as name, any_value(c) as entry from product_catalog c
  where product_name is not null group by 1 having count(*) = 1),
linked as (
  select l.*, case when code is not null then 'code' when name is not null then 'name' end as matched_by,
    case when code is not null then codes.entry else names.entry end as entry
  from invoice_lines l
  left join codes on upper(trim(l.stock_code)) = code
  left join names on upper(trim(l.product_name)) = name)
select transaction_id,
  case when matched_by is null then stock_code else entry.stock_code end as stock_code,
  case when matched_by is null then product_name else entry.product_name end as product_name,
  entry.category as category, entry.sub_category as sub_category, entry.brand as brand,
  quantity, date_time, sale_price, customer_id, country, matched_by
from linked
