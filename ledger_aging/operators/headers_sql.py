"""Expected results of the printed headers, as DuckDB SQL."""

STATEMENT_HEADER_SQL = """
SELECT max(coalesce(print_header, company_name)) AS company_name, max(company_address) AS comp_add,
       max(phone1) AS comp_tel, max(fax) AS comp_fax, max(tax_id_num) AS comp_reg_no,
       max(tax_id_num2) AS gst_reg_no, max(e_mail) AS e_mail, max(logo_image) AS logo_image
FROM company
"""

CUSTOMER_CONTACTS_SQL = """
SELECT card_code, card_name, coalesce(phone1, phone2, '') AS telephone, coalesce(fax, '') AS fax,
       coalesce(contact_person, '') AS contact_person, currency, t.payment_terms
FROM partners p LEFT JOIN payment_terms t USING (group_num)
WHERE card_type = 'C'
"""
