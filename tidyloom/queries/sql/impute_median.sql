SELECT response_id, sector, coalesce(revenue, median(revenue) OVER peers) AS revenue,
       coalesce(capital, median(capital) OVER peers) AS capital, coalesce(staff, median(staff) OVER peers) AS staff
FROM (SELECT response_id, sector,
             if(isnan(COLUMNS('revenue|capital|staff')::DOUBLE), NULL,
                COLUMNS('revenue|capital|staff')::DOUBLE) FROM firm_survey)
WINDOW peers AS (PARTITION BY sector)
