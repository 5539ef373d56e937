SELECT paymentid, payment_sequential AS paymentsequential, paymenttype, payment_installments AS paymentinstallments
FROM {{numbered_payments}}
