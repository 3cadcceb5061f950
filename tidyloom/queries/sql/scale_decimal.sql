SELECT response_id,
       COLUMNS(* EXCLUDE (response_id))
           / coalesce(10 ^ ceil(log10(nullif(max(abs(COLUMNS(* EXCLUDE (response_id)))) OVER (), 0))), 1)
FROM (SELECT response_id, if(isnan(COLUMNS('revenue|capital|subsidy')), NULL,
             COLUMNS('revenue|capital|subsidy')) FROM firm_survey)
