SELECT paymentid, order_id AS orderid, payment_sequential AS paymentsequential FROM {{numbered_payments}}
