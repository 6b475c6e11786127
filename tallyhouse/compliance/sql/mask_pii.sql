SELECT customer_id,
    lpad(if(length(ni_number) > 3, ni_number[-3:], ''), length(ni_number)::INT, '*') AS ni_number,
    lpad(if(length(phone_mobile) > 3, phone_mobile[-3:], ''), length(phone_mobile)::INT, '*') AS phone_mobile,
    make_date(year(date_of_birth), 1, 1) AS date_of_birth,
    coalesce([left(entry.postcode, 2) FOR entry IN addresses IF entry.postcode IS NOT NULL], []) AS postcode_prefixes,
    customer_type, risk_rating
FROM customers
