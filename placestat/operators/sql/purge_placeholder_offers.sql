SELECT company_name, CAST(COUNT(*) AS BIGINT) AS deleted FROM placements WHERE upper(trim(company_name)) IN ('NA','N/A','N.A','N.A.','NA.','NONE','NIL','-','--') GROUP BY company_name
