SELECT row_number() OVER (
           ORDER BY currency_code NULLS FIRST, currency_code_with NULLS FIRST,
                    date_update NULLS FIRST, rate_updated_at NULLS FIRST,
                    currency_with_div NULLS FIRST
       ) AS source_row_number,
       * EXCLUDE (source_row_number)
FROM rate_versions
