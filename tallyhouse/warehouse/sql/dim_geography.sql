WITH places AS (
    SELECT DISTINCT split_part(postcode, ' ', 1) AS postcode_area, city
    FROM (SELECT unnest(addresses, recursive := true) FROM customers) WHERE postcode IS NOT NULL
)
SELECT row_number() OVER (ORDER BY postcode_area, city NULLS FIRST) AS geo_key, postcode_area, city,
    coalesce(r.region, 'Other') AS region, if(r.region IN ('Scotland', 'Wales'), r.region, 'England') AS country
FROM places LEFT JOIN {{city_regions}} r USING (city)
