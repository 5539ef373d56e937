CREATE TABLE IF NOT EXISTS ${warehouse}.dim_users (
  userid STRING, userzipcode STRING, usercity STRING, userstate STRING
) USING parquet LOCATION '${location}/dim_users';

CREATE TABLE IF NOT EXISTS ${warehouse}.dim_sellers (
  sellerid STRING, sellerzipcode STRING, sellercity STRING, sellerstate STRING
) USING parquet LOCATION '${location}/dim_sellers';

CREATE TABLE IF NOT EXISTS ${warehouse}.dim_products (
  productid STRING, productcategory STRING, productnamelength INT, productdescriptionlength INT,
  productphotosqty INT, productweight_g INT, productlength_cm INT, productheight_cm INT, productwidth_cm INT
) USING parquet LOCATION '${location}/dim_products';

CREATE TABLE IF NOT EXISTS ${warehouse}.dim_orders (
  orderid STRING, orderstatus STRING, orderdate TIMESTAMP_NTZ, orderapproveddate TIMESTAMP_NTZ,
  pickupdate TIMESTAMP_NTZ, delivereddate TIMESTAMP_NTZ, estimatedtimedelivery TIMESTAMP_NTZ
) USING parquet LOCATION '${location}/dim_orders';

CREATE TABLE IF NOT EXISTS ${warehouse}.dim_feedback (
  feedbackid STRING, orderid STRING, feedbackscore INT,
  feedbackformsentdate TIMESTAMP_NTZ, feedbackanswerdate TIMESTAMP_NTZ
) USING parquet LOCATION '${location}/dim_feedback';

CREATE TABLE IF NOT EXISTS ${warehouse}.dim_time (
  timekey INT, fulldate DATE, year SMALLINT, quarter TINYINT, month TINYINT, day TINYINT, dayofweek TINYINT
) USING parquet LOCATION '${location}/dim_time';

CREATE TABLE IF NOT EXISTS ${warehouse}.dim_payments (
  paymentid BIGINT, paymentsequential INT, paymenttype STRING, paymentinstallments INT
) USING parquet LOCATION '${location}/dim_payments';

CREATE TABLE IF NOT EXISTS ${warehouse}.fact_sales (
  orderid STRING, productid STRING, userid STRING, sellerid STRING, paymentid BIGINT, timekey INT,
  price DECIMAL(10, 2), shippingcost DECIMAL(10, 2), paymentvalue DECIMAL(10, 2)
) USING parquet OPTIONS (
  'parquet.block.row.count.limit' 250000,
  'parquet.bloom.filter.adaptive.enabled' true,
  'parquet.bloom.filter.enabled#orderid' true,
  'parquet.bloom.filter.enabled#productid' true,
  'parquet.bloom.filter.enabled#paymentid' true
) LOCATION '${location}/fact_sales';
