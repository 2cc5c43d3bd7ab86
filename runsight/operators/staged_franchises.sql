-- Franchises with the owner's full name and renamed contact columns (DuckDB SQL over the view franchise).
SELECT franchise_id,
       first_name || ' ' || last_name AS franchise_owner_name,
       city AS franchise_city,
       country AS franchise_country,
       e_mail AS franchise_email
FROM franchise
