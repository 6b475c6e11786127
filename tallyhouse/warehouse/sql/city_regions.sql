SELECT unnest(cities) AS city, region
FROM (
    VALUES (['London'], 'London'), (['Manchester', 'Liverpool'], 'North West'),
        (['Birmingham', 'Coventry'], 'West Midlands'), (['Edinburgh', 'Glasgow'], 'Scotland'),
        (['Cardiff', 'Swansea'], 'Wales'), (['Bristol', 'Bath'], 'South West'),
        (['Leeds', 'Sheffield'], 'Yorkshire and the Humber')
) regions (cities, region)
