"""Reference SQL (DuckDB dialect) for the reports whose result SQL states exactly.

Each constant is a plain, row-at-a-time statement of what a job returns,
written independently of the Spark plans and run by the tests over the
same Parquet tables registered as views under their table names.  Jobs
with approximate results (sketches, quantiles) or free-form output have no
entry; they are tested against brute-force answers instead.
"""

from __future__ import annotations

# ---------------------------------------------------------------- fragments


def _title(x: str) -> str:
    return (
        "array_to_string(list_transform(regexp_extract_all("
        f"{x}, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), lambda w: CASE WHEN regexp_matches(w, '^[\\p{{L}}\\p{{N}}]') "
        "THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), '')"
    )


def _fund(x: str) -> str:
    return (
        f"CASE WHEN starts_with({x}, '11') THEN 'Unrestricted General Fund' "
        f"WHEN starts_with({x}, '12') THEN 'Restricted General Fund' "
        f"WHEN starts_with({x}, '2') THEN 'Debt Service Funds' "
        f"WHEN starts_with({x}, '3') THEN 'Special Revenue Funds' "
        f"WHEN starts_with({x}, '4') THEN 'Capital Projects Funds' "
        f"WHEN starts_with({x}, '5') THEN 'Enterprise Funds' "
        f"WHEN starts_with({x}, '6') THEN 'Internal Service Fund' "
        f"WHEN starts_with({x}, '7') THEN 'Trust Funds' "
        f"WHEN starts_with({x}, '81') THEN 'Agency Funds' ELSE {x} END"
    )


def _line_amt(p: str, l: str) -> str:
    return (
        f"CAST((CASE WHEN {p}.credit_memo_ind = 'Y' THEN -1 ELSE 1 END) * "
        f"(CASE WHEN {p}.single_acctg_ind = 'N' THEN round(coalesce({l}.approved_amt, 0) * coalesce({l}.approved_pct, 0) * 0.01, 2) "
        f"ELSE round(coalesce({l}.quantity, 0) * coalesce({l}.unit_price, 0), 2) + coalesce({l}.tax_amt, 0) "
        f"+ coalesce({l}.extra_amt, 0) - coalesce({l}.discount_amt, 0) END) AS DECIMAL(27,2))"
    )


def _mask(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN abs({x}) >= 10000000 THEN '###########' "
        f"ELSE lpad(regexp_replace(CAST(CAST({x} AS DECIMAL(27,2)) AS VARCHAR), '^(-?)0\\.', '\\1.'), 11, ' ') END"
    )


def _phone(area: str, number: str, ext: str) -> str:
    return f"concat(coalesce({area}, ''), ' ', coalesce({number}, ''), CASE WHEN {ext} IS NOT NULL THEN ' Ext: ' || {ext} ELSE '' END)"


def _method(x: str) -> str:
    return f"CASE WHEN starts_with({x}, '!') THEN 'ACH' ELSE 'Check' END"


def _ts(text: str) -> str:
    return f"TIMESTAMP '{text}'"


EXCLUDED = " OR ".join(f"starts_with(l.fund_code, '{p}')" for p in ("71", "72", "74", "75", "77", "79", "81"))
SCHOOLS = "('700101', '700102', '700103', '700104', '70015')"
AS_OF = _ts("2025-01-20 00:00:00")

# ------------------------------------------------------------------ payables

FUND_LABELS_SQL = f"""
SELECT invoice_code, seq_num, fund_code, {_fund('fund_code')} AS fund_label FROM invoice_lines
"""

TITLE_CASE_TEXT_SQL = f"""
SELECT invoice_code, seq_num, description, {_title('description')} AS titled FROM invoice_lines
"""

INVOICE_LINE_AMOUNTS_SQL = f"""
SELECT p.invoice_code, p.check_num, l.seq_num, {_line_amt('p', 'l')} AS line_amt
FROM invoice_payments p JOIN invoice_lines l ON l.invoice_code = p.invoice_code
"""

PAYEE_DISPLAY_NAMES_SQL = f"""
WITH k AS (
  SELECT DISTINCT l.invoice_code, l.seq_num, p.party_key, p.one_time_name, l.description
  FROM invoice_payments p JOIN invoice_lines l ON l.invoice_code = p.invoice_code
), t AS (SELECT *, {_title('description')} AS titled FROM k)
SELECT t.invoice_code, t.seq_num, t.party_key, t.one_time_name,
  CASE WHEN starts_with(t.titled, 'Refund And/Or Financial Aid') OR t.titled = 'Parent Plus Refund'
         THEN 'Student Refund And/Or Financial Aid'
       WHEN pa.party_key IS NULL OR starts_with(pa.full_name, 'NAME NOT FOUND') THEN t.one_time_name
       ELSE pa.full_name END AS vendor_name
FROM t LEFT JOIN parties pa ON pa.party_key = t.party_key
"""

FUND_CHECK_TOTALS_SQL = f"""
SELECT {_fund('l.fund_code')} AS fund, p.check_num, CAST(sum(p.net_amt) AS DECIMAL(27,2)) AS amount
FROM invoice_payments p JOIN invoice_lines l ON l.invoice_code = p.invoice_code
WHERE l.fund_code IS NOT NULL
GROUP BY 1, 2
"""

FUND_CHECK_TOTALS_COUNT_ONCE_SQL = f"""
SELECT l.fund, p.check_num, CAST(sum(p.net_amt) AS DECIMAL(27,2)) AS amount
FROM (SELECT DISTINCT * FROM invoice_payments) p
JOIN (SELECT DISTINCT invoice_code, {_fund('fund_code')} AS fund FROM invoice_lines WHERE fund_code IS NOT NULL) l
  ON l.invoice_code = p.invoice_code
GROUP BY 1, 2
"""

PERIOD = f"BETWEEN {_ts('2024-01-01 00:00:00')} AND {_ts('2024-12-31 00:00:00')}"

BANK_PAYOUT_TOTALS_SQL = f"""
SELECT c.bank_code, cv.description AS bank_name, CAST(sum(c.check_amt) AS DECIMAL(27,2)) AS bank_sum, count(*) AS check_count
FROM checks c JOIN code_values cv ON cv.code_type = 'BANK' AND cv.code = c.bank_code
WHERE c.cancel_ind IS NULL AND c.check_date {PERIOD}
GROUP BY 1, 2
"""


def _register(count_once: bool) -> str:
    if count_once:
        totals = f"""fund_tot AS (
  SELECT l.fund, p.check_num, sum(p.net_amt) AS amount
  FROM (SELECT DISTINCT * FROM invoice_payments) p
  JOIN (SELECT DISTINCT invoice_code, fund FROM lines WHERE fund_code IS NOT NULL) l ON l.invoice_code = p.invoice_code
  GROUP BY 1, 2)"""
    else:
        totals = """fund_tot AS (
  SELECT l.fund, p.check_num, sum(p.net_amt) AS amount
  FROM invoice_payments p JOIN lines l ON l.invoice_code = p.invoice_code
  WHERE l.fund_code IS NOT NULL GROUP BY 1, 2)"""
    return f"""
WITH lines AS (SELECT *, {_fund('fund_code')} AS fund, {_title('description')} AS titled FROM invoice_lines),
{totals},
bank_tot AS (
  SELECT c.bank_code, cv.description AS bank_name, sum(c.check_amt) AS bank_sum
  FROM checks c JOIN code_values cv ON cv.code_type = 'BANK' AND cv.code = c.bank_code
  WHERE c.cancel_ind IS NULL AND c.check_date {PERIOD} GROUP BY 1, 2)
SELECT l.fund AS "Fund", l.seq_num AS farinva_seq_num, p.invoice_code AS fabinvh_code, c.check_num AS chk_number,
  c.check_date, c.cancel_ind AS check_status, c.cancel_date AS void_date,
  CAST(ft.amount AS DECIMAL(27,2)) AS chk_check_amount, CAST(bt.bank_sum AS DECIMAL(27,2)) AS bank_totals,
  bt.bank_name AS bank_account_name, 'na' AS checkrun_run, pa.party_id AS vendor_number,
  CASE WHEN starts_with(l.titled, 'Refund And/Or Financial Aid') OR l.titled = 'Parent Plus Refund'
         THEN 'Student Refund And/Or Financial Aid'
       WHEN pa.party_key IS NULL OR starts_with(pa.full_name, 'NAME NOT FOUND') THEN p.one_time_name
       ELSE pa.full_name END AS vendor_name,
  ' ' AS address, c.check_date AS creation_date, p.invoice_code AS inv_chk_number,
  {_line_amt('p', 'l')} AS inv_amt, l.titled AS inv_description
FROM checks c
JOIN invoice_payments p ON p.check_num = c.check_num
JOIN lines l ON l.invoice_code = p.invoice_code
JOIN fund_tot ft ON ft.fund = l.fund AND ft.check_num = c.check_num
JOIN bank_tot bt ON bt.bank_code = c.bank_code
LEFT JOIN parties pa ON pa.party_key = p.party_key
WHERE c.check_date {PERIOD}
  AND l.fund_code IS NOT NULL AND NOT ({EXCLUDED})
  AND NOT starts_with(p.invoice_code, 'S')
  AND l.titled IS NOT NULL AND NOT starts_with(l.titled, 'Refund And/Or Financial Aid')
ORDER BY l.fund_code, bt.bank_name, c.check_num, inv_amt
"""


CHECK_REGISTER_SQL = _register(False)
CHECK_REGISTER_COUNT_ONCE_SQL = _register(True)

REGISTER_BANK_GAP_SQL = f"""
WITH r AS ({CHECK_REGISTER_SQL.replace('ORDER BY l.fund_code, bt.bank_name, c.check_num, inv_amt', '')})
SELECT bank_account_name, CAST(max(bank_totals) AS DECIMAL(27,2)) AS bank_totals,
  CAST(sum(inv_amt) AS DECIMAL(27,2)) AS register_amt,
  CAST(coalesce(sum(CASE WHEN check_status IS NOT NULL THEN inv_amt END), 0) AS DECIMAL(27,2)) AS void_amt,
  count(*) AS line_count,
  CAST(max(bank_totals) - sum(inv_amt) AS DECIMAL(27,2)) AS gap
FROM r GROUP BY 1
"""

VOID_CHECKS_SQL = """
SELECT c.check_num, c.bank_code, c.check_date, c.cancel_ind, c.cancel_date, c.check_amt,
  (SELECT count(*) FROM invoice_payments p WHERE p.check_num = c.check_num) AS invoices,
  CAST(date_diff('day', CAST(c.check_date AS DATE), CAST(c.cancel_date AS DATE)) AS INTEGER) AS days_to_void
FROM checks c WHERE c.cancel_ind IS NOT NULL
"""

_LIVE_LINES = """FROM checks c JOIN invoice_payments p ON p.check_num = c.check_num
JOIN invoice_lines l ON l.invoice_code = p.invoice_code
WHERE c.cancel_ind IS NULL"""

MONTHLY_FUND_SPEND_SQL = f"""
SELECT strftime(c.check_date, '%Y-%m') AS month, {_fund('l.fund_code')} AS fund,
  CAST(sum({_line_amt('p', 'l')}) AS DECIMAL(27,2)) AS amount, count(*) AS lines
{_LIVE_LINES}
GROUP BY 1, 2
"""

PAYEE_FUND_SPEND_SQL = f"""
SELECT CAST(year(c.check_date) AS INTEGER) AS year, {_fund('l.fund_code')} AS fund, p.party_key AS payee_key,
  CASE WHEN p.party_key IS NULL THEN upper(trim(p.one_time_name, ' ')) END AS payee_name,
  CAST(sum({_line_amt('p', 'l')}) AS DECIMAL(27,2)) AS amount
{_LIVE_LINES}
GROUP BY 1, 2, 3, 4
"""

REUSED_CHECK_NUMBERS_SQL = """
SELECT check_num, count(*) AS rows, count(DISTINCT bank_code) AS banks,
  list_sort(list_distinct(list(bank_code))) AS bank_codes, CAST(sum(check_amt) AS DECIMAL(27,2)) AS total_amt
FROM checks GROUP BY 1 HAVING count(*) >= 2
"""

UNMATCHED_INVOICE_PAYMENTS_SQL = """
SELECT * FROM (
  SELECT p.invoice_code, p.check_num, p.net_amt,
    CASE WHEN NOT EXISTS (SELECT 1 FROM checks c WHERE c.check_num = p.check_num)
              AND NOT EXISTS (SELECT 1 FROM invoice_lines l WHERE l.invoice_code = p.invoice_code) THEN 'neither'
         WHEN NOT EXISTS (SELECT 1 FROM checks c WHERE c.check_num = p.check_num) THEN 'no check'
         WHEN NOT EXISTS (SELECT 1 FROM invoice_lines l WHERE l.invoice_code = p.invoice_code) THEN 'no lines' END AS problem
  FROM invoice_payments p) WHERE problem IS NOT NULL
"""

PAYMENT_METHOD_TOTALS_SQL = f"""
SELECT CAST(year(check_date) AS INTEGER) AS year, {_method('check_num')} AS method, bank_code,
  count(*) AS checks, CAST(sum(check_amt) AS DECIMAL(27,2)) AS amount
FROM checks WHERE cancel_ind IS NULL GROUP BY 1, 2, 3
"""

TOP_VENDORS_BY_YEAR_SQL = """
WITH paid AS (
  SELECT CAST(year(c.check_date) AS INTEGER) AS year, p.party_key, CAST(sum(p.net_amt) AS DECIMAL(27,2)) AS paid
  FROM checks c JOIN invoice_payments p ON p.check_num = c.check_num
  WHERE c.cancel_ind IS NULL AND p.party_key IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY paid DESC, party_key) AS INTEGER) AS rank FROM paid)
SELECT year, rank, party_key, paid FROM ranked WHERE rank <= 10
"""

MONEY_MASK_TEXT_SQL = f"""
SELECT check_num, check_amt, {_mask('check_amt')} AS amount_text FROM checks
"""

CHECK_INVOICE_MISMATCH_SQL = """
SELECT * FROM (
  SELECT c.check_num, c.bank_code, c.check_date, c.cancel_ind, c.check_amt,
    (SELECT count(*) FROM invoice_payments p WHERE p.check_num = c.check_num) AS invoices,
    CAST(coalesce((SELECT sum(p.net_amt) FROM invoice_payments p WHERE p.check_num = c.check_num), 0) AS DECIMAL(27,2)) AS invoice_total,
    CAST(c.check_amt - coalesce((SELECT sum(p.net_amt) FROM invoice_payments p WHERE p.check_num = c.check_num), 0) AS DECIMAL(27,2)) AS gap
  FROM checks c) WHERE gap <> 0
"""

ONE_TIME_PAYEE_VARIANTS_SQL = """
WITH s AS (
  SELECT upper(regexp_replace(one_time_name, '[^\\p{L}\\p{N}]', '', 'g')) AS name_key, one_time_name,
    count(*) AS payments, CAST(sum(net_amt) AS DECIMAL(27,2)) AS net_total
  FROM invoice_payments WHERE party_key IS NULL AND one_time_name IS NOT NULL GROUP BY 1, 2)
SELECT name_key, one_time_name, payments, net_total, count(*) OVER (PARTITION BY name_key) AS spellings FROM s
QUALIFY count(*) OVER (PARTITION BY name_key) >= 2
"""

# ------------------------------------------------------------------- vendors

_PREFERRED_EMAIL = """pe AS (
  SELECT party_key, email_type, email FROM (
    SELECT party_key, e.email_type AS email_type, e.email AS email,
      row_number() OVER (PARTITION BY party_key ORDER BY
        CASE e.email_type WHEN 'VNDP' THEN 0 WHEN 'WORK' THEN 1 WHEN 'INST' THEN 2 ELSE 3 END, e.email) AS rn
    FROM (SELECT party_key, unnest(emails) AS e FROM parties)
    WHERE e.email IS NOT NULL AND e.email_type IN ('VNDP', 'WORK', 'INST', 'PERS'))
  WHERE rn = 1)"""

PREFERRED_EMAILS_SQL = f"WITH {_PREFERRED_EMAIL} SELECT party_key, email_type, email FROM pe"

_ADDRESS_AS_OF = """addr AS (
  SELECT * FROM (
    SELECT party_key, a.address_id AS address_id, a.type_rank AS type_rank, a.line1 AS line1, a.line2 AS line2,
      a.city AS city, a.postal_code AS postal_code, a.state_code AS state_code, a.country AS country,
      row_number() OVER (PARTITION BY party_key ORDER BY a.type_rank ASC NULLS LAST, a.address_id DESC NULLS LAST) AS rn
    FROM (SELECT party_key, unnest(addresses) AS a FROM parties)
    WHERE a.status = 'A' AND a.valid_from IS NOT NULL AND a.valid_from <= TIMESTAMP '2025-01-01 00:00:00'
      AND (a.valid_to IS NULL OR a.valid_to >= TIMESTAMP '2025-01-01 00:00:00'))
  WHERE rn = 1)"""

ADDRESSES_AS_OF_SQL = f"""
WITH {_ADDRESS_AS_OF}
SELECT party_key, address_id, type_rank, line1, line2, city, postal_code, state_code, country FROM addr
"""

VENDOR_PHONE_LINES_SQL = f"""
SELECT party_key, v.phone_area AS phone_area, v.phone_number AS phone_number, v.phone_ext AS phone_ext,
  {_phone('v.phone_area', 'v.phone_number', 'v.phone_ext')} AS phone
FROM (SELECT party_key, unnest(vendor_profiles) AS v FROM parties)
"""

VENDOR_CONTACT_SHEET_SQL = f"""
WITH {_PREFERRED_EMAIL},
prof AS (SELECT party_key, short_name, unnest(vendor_profiles) AS v FROM parties)
SELECT prof.party_key, prof.short_name AS merchant_name, {_title('v.line1')} AS line1, {_title('v.line2')} AS line2,
  {_title('v.city')} AS city, v.postal_code AS postal_code, st.code AS state_code,
  CASE WHEN v.country IS NULL OR v.country = '01' THEN 'US' ELSE v.country END AS country,
  coalesce(dt.description, 'Net 30 days') AS payment_terms,
  {_phone('v.phone_area', 'v.phone_number', 'v.phone_ext')} AS phone, pe.email
FROM prof
LEFT JOIN code_values st ON st.code_type = 'STAT' AND st.description = v.state_name
LEFT JOIN code_values dt ON dt.code_type = 'DISC' AND dt.code = v.terms_code
LEFT JOIN pe ON pe.party_key = prof.party_key
"""

VENDOR_PAYMENT_METHODS_SQL = f"""
SELECT p.party_key, p.one_time_name,
  array_to_string(list_sort(list_distinct(list({_method('c.check_num')}))), '; ') AS payment_type,
  count(*) AS payments
FROM checks c JOIN invoice_payments p ON p.check_num = c.check_num
WHERE c.cancel_ind IS NULL GROUP BY 1, 2
"""


def _vendor_spend(count_once: bool) -> str:
    keys = (
        "vendor_id, merchant_name, address, address_2nd, city, postal_code, stvstastate_code, country, "
        "payment_terms, contact_name, phone, email_address, tax_id"
    )
    if count_once:
        total = "(SELECT sum(check_amt) FROM (SELECT DISTINCT g2.check_num, g2.bank_code, g2.check_date, g2.check_amt, g2.cancel_ind, g2.cancel_date FROM rows g2 WHERE " + " AND ".join(
            f"g2.{k} IS NOT DISTINCT FROM g.{k}" for k in keys.split(", ")
        ) + "))"
        count = "(SELECT count(*) FROM (SELECT DISTINCT g2.check_num, g2.bank_code, g2.check_date, g2.check_amt, g2.cancel_ind, g2.cancel_date FROM rows g2 WHERE " + " AND ".join(
            f"g2.{k} IS NOT DISTINCT FROM g.{k}" for k in keys.split(", ")
        ) + "))"
        agg = f"""SELECT {keys}, {total} AS total, {count} AS number_of_checks, payment_type, last_date_paid FROM (
  SELECT {keys}, array_to_string(list_sort(list_distinct(list({_method('check_num')}))), '; ') AS payment_type,
    max(check_date) AS last_date_paid FROM rows GROUP BY ALL) g"""
    else:
        agg = f"""SELECT {keys}, sum(check_amt) AS total, count(*) AS number_of_checks,
    array_to_string(list_sort(list_distinct(list({_method('check_num')}))), '; ') AS payment_type,
    max(check_date) AS last_date_paid
  FROM rows GROUP BY {keys}"""
    return f"""
WITH {_PREFERRED_EMAIL},
base AS (
  SELECT c.*, p.party_key, p.one_time_name
  FROM checks c JOIN invoice_payments p ON p.check_num = c.check_num
  WHERE c.cancel_ind IS NULL AND c.check_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
),
withp AS (
  SELECT b.*, pa.party_id, pa.short_name, pa.tax_id, v
  FROM base b LEFT JOIN parties pa ON pa.party_key = b.party_key
  LEFT JOIN LATERAL (SELECT unnest(pa.vendor_profiles) AS v) ON TRUE
),
rows AS (
  SELECT w.check_num, w.bank_code, w.check_date, w.check_amt, w.cancel_ind, w.cancel_date,
    w.party_id AS vendor_id,
    coalesce(w.short_name, {_title('w.one_time_name')}) AS merchant_name,
    {_title('w.v.line1')} AS address, {_title('w.v.line2')} AS address_2nd, {_title('w.v.city')} AS city,
    w.v.postal_code AS postal_code, st.code AS stvstastate_code,
    CASE WHEN w.v.country IS NULL OR w.v.country = '01' THEN 'US' ELSE w.v.country END AS country,
    coalesce(dt.description, 'Net 30 days') AS payment_terms, w.v.contact AS contact_name,
    {_phone('w.v.phone_area', 'w.v.phone_number', 'w.v.phone_ext')} AS phone,
    pe.email AS email_address, w.tax_id
  FROM withp w
  LEFT JOIN code_values st ON st.code_type = 'STAT' AND st.description = w.v.state_name
  LEFT JOIN code_values dt ON dt.code_type = 'DISC' AND dt.code = w.v.terms_code
  LEFT JOIN pe ON pe.party_key = w.party_key
),
agg AS ({agg})
SELECT vendor_id, CAST(NULL AS VARCHAR) AS remi_id, merchant_name, address, address_2nd, city, postal_code,
  stvstastate_code, country, {_mask('total')} AS total_spend, 'USD' AS payment_currency, payment_type,
  {_mask('total')} AS total_currency, number_of_checks, payment_terms, last_date_paid, contact_name, phone,
  email_address, tax_id, CAST(NULL AS VARCHAR) AS buyer_entity_name, CAST(NULL AS VARCHAR) AS vendor
FROM agg ORDER BY vendor_id DESC NULLS FIRST
"""


VENDOR_SPEND_SQL = _vendor_spend(False)
VENDOR_SPEND_COUNT_ONCE_SQL = _vendor_spend(True)

VENDOR_SPEND_LEGACY_SQL = f"""
WITH {_PREFERRED_EMAIL}, {_ADDRESS_AS_OF},
base AS (
  SELECT c.*, p.party_key, p.one_time_name
  FROM checks c JOIN invoice_payments p ON p.check_num = c.check_num
  WHERE c.cancel_ind IS NULL AND c.check_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
),
withp AS (
  SELECT b.*, pa.party_id, pa.short_name, pa.tax_id, v
  FROM base b LEFT JOIN parties pa ON pa.party_key = b.party_key
  LEFT JOIN LATERAL (SELECT unnest(pa.vendor_profiles) AS v) ON TRUE
),
rows AS (
  SELECT w.check_num, w.check_date, w.check_amt,
    w.party_id AS vendor_id, coalesce(w.short_name, {_title('w.one_time_name')}) AS merchant_name,
    a.line1 AS address, a.line2 AS address_2nd, a.city AS city, a.postal_code AS postal_code, a.state_code AS state_code,
    CASE WHEN a.country = '01' THEN 'US' ELSE a.country END AS country,
    CASE WHEN w.v.terms_code IS NOT NULL THEN 'Net ' || w.v.terms_code END AS payment_terms,
    w.v.contact AS contact_name,
    {_phone('w.v.phone_area', 'w.v.phone_number', 'w.v.phone_ext')} AS phone,
    pe.email AS email_address, w.tax_id
  FROM withp w LEFT JOIN addr a ON a.party_key = w.party_key LEFT JOIN pe ON pe.party_key = w.party_key
)
SELECT vendor_id, CAST(NULL AS VARCHAR) AS remi_id, merchant_name, address, address_2nd, city, postal_code, state_code,
  country, CAST(sum(check_amt) AS DECIMAL(27,2)) AS total_spend, 'USD' AS payment_currency,
  array_to_string(list_sort(list_distinct(list({_method('check_num')}))), '; ') AS payment_type,
  CAST(sum(check_amt) AS DECIMAL(27,2)) AS total_currency, count(*) AS number_of_checks, payment_terms,
  max(check_date) AS last_date_paid, contact_name, phone, email_address, tax_id,
  CAST(NULL AS VARCHAR) AS buyer_entity_name, CAST(NULL AS VARCHAR) AS vendor
FROM rows
GROUP BY vendor_id, merchant_name, address, address_2nd, city, postal_code, state_code, country, payment_terms,
  contact_name, phone, email_address, tax_id
ORDER BY vendor_id DESC NULLS FIRST
"""

# ------------------------------------------------------------------- transit

_ACTIVE = f"SELECT term_code FROM terms WHERE pass_start <= {AS_OF} AND pass_end >= {AS_OF}"

ACTIVE_PASS_TERMS_SQL = f"SELECT term_code, pass_start, pass_end FROM terms WHERE pass_start <= {AS_OF} AND pass_end >= {AS_OF}"

ACTIVE_TERMS_WITH_LEAD_SQL = f"""
SELECT term_code, start_date, end_date FROM terms
WHERE start_date - INTERVAL 8 DAY <= {AS_OF} AND {AS_OF} <= end_date AND term_code NOT IN ('000000', '999999')
"""

NET_FEE_PAYERS_SQL = f"""
SELECT party_key, term_code, CAST(sum(amount) AS DECIMAL(27,2)) AS net_amount
FROM ledger WHERE detail_code = 'TBUS' AND term_code IN ({_ACTIVE})
GROUP BY 1, 2 HAVING sum(amount) > 0
"""

LEDGER_BY_ACTIVE_TERM_SQL = f"""
WITH t AS ({_ACTIVE})
SELECT l.party_key, l.term_code, CAST(sum(l.amount) AS DECIMAL(27,2)) AS repeated_total, sum(l.amount) > 0 AS positive
FROM ledger l CROSS JOIN t
WHERE l.detail_code = 'TBUS' AND l.term_code IN (SELECT term_code FROM t)
GROUP BY 1, 2
"""

_ISSUE = "CASE WHEN issue_number = '00' THEN '01' ELSE issue_number END"
_TAIL = "CASE WHEN length(card_long) >= 8 THEN right(card_long, 8) END"

PASS_NUMBERS_SQL = f"""
SELECT card_number, card_long, issue_number, concat('721', lpad(card_number, 8, '0'), {_ISSUE}) AS pass_number,
  concat('721', {_TAIL}, {_ISSUE}) AS legacy_pass_number
FROM cards
"""

CARD_HOLDER_IDS_SQL = f"""
SELECT c.card_long, c.issue_number, c.holder_id, p.party_key
FROM (SELECT *, concat('K', {_TAIL}) AS holder_id FROM cards) c LEFT JOIN parties p ON p.party_id = c.holder_id
"""

UNMATCHED_CARDS_SQL = """
SELECT card_number, card_long, issue_number, issued_ts FROM cards c
WHERE NOT EXISTS (SELECT 1 FROM parties p WHERE substr(p.party_id, 2, 9) = lpad(c.card_number, 8, '0'))
"""

FEE_PAYERS_BY_TERM_SQL = """
WITH g AS (SELECT party_key, term_code, sum(amount) AS net FROM ledger WHERE detail_code = 'TBUS' GROUP BY 1, 2)
SELECT term_code, count(*) FILTER (WHERE net > 0) AS positive, count(*) FILTER (WHERE net = 0) AS zero,
  count(*) FILTER (WHERE net < 0) AS negative, CAST(sum(net) AS DECIMAL(27,2)) AS net_total
FROM g GROUP BY 1
"""

STUDENT_TERM_BALANCES_SQL = """
SELECT party_key, term_code, CAST(sum(amount) AS DECIMAL(27,2)) AS balance,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(27,2)) AS charges,
  CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(27,2)) AS credits, count(*) AS rows
FROM ledger GROUP BY 1, 2
"""

RUNNING_FEE_BALANCE_SQL = """
SELECT party_key, term_code, entry_ts, tran_number, amount,
  CAST(sum(amount) OVER (PARTITION BY party_key, term_code ORDER BY entry_ts, tran_number
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(27,2)) AS running
FROM ledger WHERE detail_code = 'TBUS'
"""

LEDGER_DUPLICATE_ROWS_SQL = """
SELECT party_key, tran_number, term_code, detail_code, amount, entry_ts, description, count(*) AS copies
FROM ledger GROUP BY ALL HAVING count(*) >= 2
"""

TRANSIT_PASS_EXPORT_SQL = f"""
WITH payers AS (
  SELECT party_key FROM ledger WHERE detail_code = 'TBUS' AND term_code IN ({_ACTIVE})
  GROUP BY party_key, term_code HAVING sum(amount) > 0
), keys AS (SELECT substr(p.party_id, 2, 9) AS k FROM payers y JOIN parties p ON p.party_key = y.party_key)
SELECT concat('721', lpad(card_number, 8, '0'), {_ISSUE}) AS cardnumber
FROM cards WHERE lpad(card_number, 8, '0') IN (SELECT k FROM keys)
"""

TRANSIT_PASSES_BY_ATTRIBUTE_SQL = f"""
WITH holders AS (
  SELECT p.party_id AS h FROM parties p
  WHERE p.party_key IN (SELECT party_key FROM learners WHERE list_contains(attributes, 'MTDB') AND term_code IN ({_ACTIVE}))
  UNION SELECT code FROM code_values WHERE code_type = 'MTDWL'
)
SELECT DISTINCT concat('721', {_TAIL}, {_ISSUE}) AS cardnumber FROM cards
WHERE concat('K', {_TAIL}) IN (SELECT h FROM holders)
"""

LEDGER_LATE_POSTS_SQL = """
SELECT l.party_key, l.tran_number, l.term_code, l.detail_code, l.amount, l.entry_ts, t.end_date,
  CAST(date_diff('day', CAST(t.end_date AS DATE), CAST(l.entry_ts AS DATE)) AS INTEGER) AS days_late
FROM ledger l JOIN terms t ON t.term_code = l.term_code
WHERE date_diff('day', CAST(t.end_date AS DATE), CAST(l.entry_ts AS DATE)) > 0
"""

# -------------------------------------------------------------------- roster

_OPEN = """SELECT term_code FROM terms WHERE reg_allowed = 'Y'
  AND len(list_filter(contracts, lambda c: c.sponsor_key = 1002 AND c.contract_num = 20001)) > 0"""

OPEN_CONTRACT_TERMS_SQL = _OPEN

ROSTER_CANDIDATES_SQL = f"""
SELECT DISTINCT l.party_key, l.term_code, p.school_code, p.school_code IN {SCHOOLS} AS listed
FROM learners l LEFT JOIN parties p ON p.party_key = l.party_key
WHERE l.student_type = 'Y' AND l.term_code IN ({_OPEN})
"""

_CONTRACT_ROWS = "SELECT * FROM assignments WHERE sponsor_key = 1002 AND contract_num = 20001"

UNASSIGNED_CANDIDATES_SQL = f"""
SELECT * FROM ({ROSTER_CANDIDATES_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({_CONTRACT_ROWS}) a WHERE a.party_key = c.party_key AND a.term_code = c.term_code)
"""

ROSTER_NULL_SCHOOL_STUDENTS_SQL = f"""
SELECT c.party_key, c.term_code,
  EXISTS (SELECT 1 FROM ({_CONTRACT_ROWS}) a WHERE a.party_key = c.party_key AND a.term_code = c.term_code) AS has_assignment
FROM ({ROSTER_CANDIDATES_SQL}) c WHERE c.school_code IS NULL
"""

NEXT_PRIORITIES_SQL = """
SELECT k.party_key, k.term_code,
  CAST(coalesce((SELECT max(a.priority) FROM assignments a WHERE a.party_key = k.party_key AND a.term_code = k.term_code), 0) + 1 AS INTEGER) AS next_priority
FROM (SELECT DISTINCT party_key, term_code FROM learners) k
"""

ASSIGNMENT_PRIORITY_CONFLICTS_SQL = """
SELECT party_key, term_code, priority, count(*) AS rows, count(DISTINCT (sponsor_key, contract_num)) AS contracts
FROM assignments WHERE del_ind IS DISTINCT FROM 'D'
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def _plan(strict: bool) -> str:
    orphan = "soft_delete" if strict else "orphan"
    no_school_new = "ignore" if strict else "insert_deleted"
    return f"""
WITH open_terms AS ({_OPEN}),
lrn AS (SELECT DISTINCT party_key, term_code, student_type FROM learners WHERE term_code IN (SELECT term_code FROM open_terms)),
lk AS (
  SELECT lrn.party_key, lrn.term_code,
    CASE WHEN lrn.student_type IS DISTINCT FROM 'Y' THEN 'other'
         WHEN p.school_code IS NULL THEN 'no_school'
         WHEN p.school_code IN {SCHOOLS} THEN 'listed' ELSE 'other' END AS kind
  FROM lrn LEFT JOIN parties p ON p.party_key = lrn.party_key),
st AS (
  SELECT party_key, term_code, CASE WHEN bool_or(del_ind IS DISTINCT FROM 'D') THEN 'live' ELSE 'deleted' END AS state
  FROM assignments WHERE sponsor_key = 1002 AND contract_num = 20001 AND term_code IN (SELECT term_code FROM open_terms)
  GROUP BY 1, 2)
SELECT coalesce(lk.party_key, st.party_key) AS party_key, coalesce(lk.term_code, st.term_code) AS term_code,
  CASE WHEN lk.kind IS NULL THEN CASE WHEN st.state = 'live' THEN '{orphan}' ELSE 'keep' END
       WHEN lk.kind = 'listed' THEN CASE WHEN st.state IS NULL THEN 'insert' WHEN st.state = 'live' THEN 'keep' ELSE 'reactivate' END
       WHEN lk.kind = 'no_school' THEN CASE WHEN st.state IS NULL THEN '{no_school_new}' WHEN st.state = 'live' THEN 'soft_delete' ELSE 'keep' END
       ELSE CASE WHEN st.state IS NULL THEN 'ignore' WHEN st.state = 'live' THEN 'soft_delete' ELSE 'keep' END END AS action
FROM lk FULL OUTER JOIN st ON lk.party_key = st.party_key AND lk.term_code = st.term_code
"""


ROSTER_PLAN_SQL = _plan(False)
ROSTER_PLAN_STRICT_SQL = _plan(True)


def _reconcile(touched_only: bool, change_set: bool) -> str:
    scope = (
        " AND (party_key, term_code) IN (SELECT DISTINCT party_key, term_code FROM registration_events WHERE party_key IS NOT NULL)"
        if touched_only
        else ""
    )
    body = f"""
WITH plan AS ({ROSTER_PLAN_SQL}),
acts AS (SELECT party_key, term_code, action FROM plan WHERE action IN ('soft_delete', 'reactivate'){scope}),
upd AS (
  SELECT a.party_key, a.sponsor_key, a.contract_num, a.term_code, a.priority, a.del_ind AS old_del_ind,
    CASE WHEN a.sponsor_key = 1002 AND a.contract_num = 20001 AND x.action = 'soft_delete' AND a.del_ind IS DISTINCT FROM 'D' THEN 'D'
         WHEN a.sponsor_key = 1002 AND a.contract_num = 20001 AND x.action = 'reactivate' THEN NULL
         ELSE a.del_ind END AS del_ind,
    a.auth_ind, a.roll_ind, a.origin, a.activity_ts,
    CASE WHEN a.sponsor_key = 1002 AND a.contract_num = 20001 THEN x.action END AS change
  FROM assignments a LEFT JOIN acts x ON x.party_key = a.party_key AND x.term_code = a.term_code),
adds AS (
  SELECT p.party_key, CAST(1002 AS BIGINT) AS sponsor_key, CAST(20001 AS BIGINT) AS contract_num, p.term_code,
    CAST(coalesce((SELECT max(a.priority) FROM assignments a WHERE a.party_key = p.party_key AND a.term_code = p.term_code), 0) + 1 AS INTEGER) AS priority,
    CAST(NULL AS VARCHAR) AS old_del_ind,
    CASE WHEN p.action = 'insert_deleted' THEN 'D' END AS del_ind, 'Y' AS auth_ind, 'N' AS roll_ind,
    'A-G Automation' AS origin, TIMESTAMP '2025-01-20 00:00:00' AS activity_ts, p.action AS change
  FROM plan p WHERE p.action IN ('insert', 'insert_deleted'){scope})
"""
    if change_set:
        return body + """
SELECT party_key, term_code, priority, change, old_del_ind, del_ind AS new_del_ind
FROM upd WHERE old_del_ind IS DISTINCT FROM del_ind
UNION ALL
SELECT party_key, term_code, priority, change, old_del_ind, del_ind AS new_del_ind FROM adds
"""
    cols = "party_key, sponsor_key, contract_num, term_code, priority, del_ind, auth_ind, roll_ind, origin, activity_ts"
    return body + f"SELECT {cols} FROM upd UNION ALL SELECT {cols} FROM adds\n"


RECONCILE_ROSTER_SQL = _reconcile(False, False)
ROSTER_CHANGE_SET_SQL = _reconcile(False, True)
RECONCILE_ROSTER_ON_EVENTS_SQL = _reconcile(True, False)

# ----------------------------------------------------------------- hierarchy

_REMOVABLE = """SELECT node_id, name FROM lms_nodes
WHERE node_type = 'account' AND parent_id = 1
  AND NOT coalesce(contains(name, 'Manually-Created Courses'), FALSE)
  AND NOT coalesce(contains(name, 'DemoShell DemoShell'), FALSE)"""

REMOVABLE_ACCOUNTS_SQL = _REMOVABLE

COURSES_TO_MOVE_SQL = f"""
SELECT node_id, parent_id AS from_account FROM lms_nodes
WHERE node_type = 'course' AND parent_id IN (SELECT node_id FROM ({_REMOVABLE}))
"""

_TREE = """tree(node_id, depth, branch) AS (
  SELECT node_id, 0, CAST(NULL AS BIGINT) FROM lms_nodes WHERE node_id = 1 AND node_type = 'account'
  UNION ALL
  SELECT n.node_id, t.depth + 1, coalesce(t.branch, n.node_id)
  FROM lms_nodes n JOIN tree t ON n.parent_id = t.node_id WHERE n.node_type = 'account')"""

ACCOUNT_DEPTHS_SQL = f"WITH RECURSIVE {_TREE} SELECT node_id, CAST(depth AS INTEGER) AS depth, branch FROM tree"

COURSES_UNDER_SUBTREE_SQL = f"""
WITH RECURSIVE {_TREE}
SELECT c.node_id, t.branch AS top_account, CAST(t.depth AS INTEGER) AS depth
FROM lms_nodes c JOIN tree t ON c.parent_id = t.node_id
WHERE c.node_type = 'course' AND t.branch IN (SELECT node_id FROM ({_REMOVABLE}))
"""

SUBTREE_COURSE_COUNTS_SQL = f"""
WITH RECURSIVE {_TREE},
clo(anc, node) AS (
  SELECT node_id, node_id FROM tree
  UNION ALL
  SELECT c.anc, n.node_id FROM clo c JOIN lms_nodes n ON n.parent_id = c.node WHERE n.node_type = 'account')
SELECT t.node_id,
  (SELECT count(*) FROM lms_nodes x WHERE x.node_type = 'course' AND x.parent_id = t.node_id) AS direct_courses,
  (SELECT count(*) FROM lms_nodes x JOIN clo ON clo.node = x.parent_id WHERE x.node_type = 'course' AND clo.anc = t.node_id) AS subtree_courses
FROM tree t
"""


def _consolidate(moves: str) -> str:
    return f"""
WITH RECURSIVE {_TREE},
moves AS ({moves}),
moved AS (
  SELECT n.node_id, n.node_type, CASE WHEN n.node_id IN (SELECT node_id FROM moves) THEN CAST(1 AS BIGINT) ELSE n.parent_id END AS parent_id,
    n.name, n.workflow_state
  FROM lms_nodes n),
dropped AS (
  SELECT node_id FROM ({_REMOVABLE}) r WHERE NOT EXISTS (SELECT 1 FROM moved m WHERE m.parent_id = r.node_id))
SELECT * FROM moved WHERE node_id NOT IN (SELECT node_id FROM dropped)
"""


CONSOLIDATE_ACCOUNTS_SQL = _consolidate(f"SELECT node_id FROM ({COURSES_TO_MOVE_SQL})")
CONSOLIDATE_ACCOUNTS_NESTED_SQL = _consolidate(
    f"""SELECT c.node_id FROM lms_nodes c JOIN tree t ON c.parent_id = t.node_id
  WHERE c.node_type = 'course' AND t.branch IN (SELECT node_id FROM ({_REMOVABLE}))"""
)

DANGLING_LMS_NODES_SQL = """
SELECT n.node_id, n.node_type, n.parent_id,
  CASE WHEN n.parent_id IS NULL THEN 'no parent' WHEN o.node_id IS NULL THEN 'missing parent' ELSE 'course parent' END AS problem
FROM lms_nodes n LEFT JOIN lms_nodes o ON o.node_id = n.parent_id
WHERE n.node_id <> 1 AND (n.parent_id IS NULL OR o.node_id IS NULL OR o.node_type = 'course')
"""

# ---------------------------------------------- student accounts and enrolment

STUDENT_RECEIVABLES_AGING_SQL = f"""
WITH counted AS (SELECT * FROM ledger WHERE entry_ts <= {AS_OF}),
credits AS (SELECT party_key, -sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) AS paid FROM counted GROUP BY 1),
charges AS (
  SELECT party_key, entry_ts, amount, sum(amount) OVER (PARTITION BY party_key ORDER BY entry_ts, tran_number ROWS UNBOUNDED PRECEDING) AS upto
  FROM counted WHERE amount > 0),
unpaid AS (
  SELECT party_key, {AS_OF} - entry_ts AS age, least(amount, greatest(upto - paid, 0)) AS due
  FROM charges JOIN credits USING (party_key))
SELECT party_key,
  CAST(sum(CASE WHEN age <= INTERVAL 30 DAY THEN due ELSE 0 END) AS DECIMAL(27,2)) AS due_30,
  CAST(sum(CASE WHEN age > INTERVAL 30 DAY AND age <= INTERVAL 60 DAY THEN due ELSE 0 END) AS DECIMAL(27,2)) AS due_60,
  CAST(sum(CASE WHEN age > INTERVAL 60 DAY AND age <= INTERVAL 90 DAY THEN due ELSE 0 END) AS DECIMAL(27,2)) AS due_90,
  CAST(sum(CASE WHEN age > INTERVAL 90 DAY THEN due ELSE 0 END) AS DECIMAL(27,2)) AS due_older,
  CAST(sum(due) AS DECIMAL(27,2)) AS total_due
FROM unpaid GROUP BY 1 HAVING sum(due) > 0
"""

SPONSOR_BILLING_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY party_key, term_code ORDER BY priority, sponsor_key, contract_num) AS rn
  FROM assignments WHERE auth_ind = 'Y' AND del_ind IS DISTINCT FROM 'D')
SELECT a.sponsor_key, a.contract_num, a.term_code, a.party_key, CAST(sum(l.amount) AS DECIMAL(27,2)) AS charges
FROM ranked a JOIN ledger l ON l.party_key = a.party_key AND l.term_code = a.term_code
WHERE a.rn = 1 AND l.detail_code NOT IN ('PAYC', 'PAYW', 'REFN')
GROUP BY 1, 2, 3, 4 HAVING sum(l.amount) > 0
"""

ROSTER_ASSIGNMENT_HISTORY_SQL = """
WITH taken AS (SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS n FROM (SELECT DISTINCT snapshot_ts FROM assignment_snapshots)),
contracts AS (SELECT DISTINCT party_key, term_code, sponsor_key, contract_num FROM assignment_snapshots),
known AS (
  SELECT party_key, term_code, sponsor_key, contract_num, snapshot_ts,
    CASE WHEN bool_or(del_ind IS DISTINCT FROM 'D') THEN 'live' ELSE 'deleted' END AS state
  FROM assignment_snapshots GROUP BY ALL),
states AS (
  SELECT c.*, t.snapshot_ts, t.n, coalesce(k.state, 'absent') AS state
  FROM contracts c CROSS JOIN taken t LEFT JOIN known k USING (party_key, term_code, sponsor_key, contract_num, snapshot_ts)),
steps AS (
  SELECT *, coalesce(lag(state) OVER (PARTITION BY party_key, term_code, sponsor_key, contract_num ORDER BY n), 'absent') AS old_state FROM states)
SELECT party_key, term_code, sponsor_key, contract_num,
  row_number() OVER (PARTITION BY party_key, term_code, sponsor_key, contract_num ORDER BY n) AS step, snapshot_ts, old_state, state AS new_state
FROM steps WHERE old_state <> state
"""

_REGISTERED = """
SELECT party_key, term_code, crn, bool_or(kind ILIKE 'register') AS registered, max(event_ts) AS last_ts
FROM (SELECT *, rank() OVER (PARTITION BY party_key, term_code, crn ORDER BY event_ts DESC, event_id DESC) AS r
  FROM registration_events WHERE party_key IS NOT NULL)
WHERE r = 1 GROUP BY 1, 2, 3
"""

ROSTER_WITHOUT_REGISTRATION_SQL = f"""
WITH courses AS ({_REGISTERED}),
covered AS (
  SELECT DISTINCT party_key, term_code FROM assignments
  WHERE sponsor_key = 1002 AND contract_num = 20001 AND del_ind IS DISTINCT FROM 'D' AND term_code IN ({OPEN_CONTRACT_TERMS_SQL}))
SELECT party_key, term_code, count(crn) AS dropped_courses, max(last_ts) AS last_event_ts
FROM covered LEFT JOIN courses USING (party_key, term_code)
GROUP BY 1, 2 HAVING NOT coalesce(bool_or(registered), FALSE)
"""

DUAL_ENROLMENT_OUTCOMES_SQL = """
WITH students AS (SELECT party_key, min(term_code) AS cohort FROM learners WHERE student_type = 'Y' GROUP BY 1)
SELECT s.cohort, p.school_code,
  EXISTS (SELECT 1 FROM assignments a WHERE a.party_key = s.party_key AND a.sponsor_key = 1002 AND a.contract_num = 20001
    AND a.del_ind IS DISTINCT FROM 'D') AS covered,
  count(*) AS students,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM learners l WHERE l.party_key = s.party_key AND l.term_code > s.cohort AND l.student_type <> 'Y')) AS continued
FROM students s LEFT JOIN parties p USING (party_key) GROUP BY 1, 2, 3
"""

ENROLMENT_PACE_SQL = """
WITH e AS (
  SELECT r.*, date_diff('day', CAST(t.start_date AS DATE), CAST(r.event_ts AS DATE)) AS day
  FROM registration_events r JOIN terms t USING (term_code) WHERE party_key IS NOT NULL),
days AS (SELECT term_code, unnest(range(min(day), max(day) + 1)) AS day FROM e GROUP BY 1),
seats AS (
  SELECT d.term_code, d.day, e.party_key, e.crn, e.kind ILIKE 'register' AS register,
    rank() OVER (PARTITION BY d.term_code, d.day, e.party_key, e.crn ORDER BY e.event_ts DESC, e.event_id DESC) AS r
  FROM days d JOIN e ON e.term_code = d.term_code AND e.day <= d.day),
taken AS (SELECT term_code, day, party_key, crn FROM seats WHERE r = 1 GROUP BY ALL HAVING bool_or(register))
SELECT d.term_code, CAST(d.day AS INTEGER) AS day, count(t.crn) AS seats, count(DISTINCT t.party_key) AS students
FROM days d LEFT JOIN taken t USING (term_code, day) GROUP BY 1, 2
"""

REGISTRATIONS_WITHOUT_FEE_SQL = f"""
WITH registered AS (SELECT party_key, term_code, count(*) AS courses FROM ({_REGISTERED}) WHERE registered GROUP BY 1, 2),
fees AS (SELECT party_key, term_code, sum(amount) AS fee FROM ledger WHERE detail_code = 'TBUS' GROUP BY 1, 2)
SELECT party_key, term_code, courses, CAST(coalesce(fee, 0) AS DECIMAL(27,2)) AS fee
FROM registered LEFT JOIN fees USING (party_key, term_code) WHERE coalesce(fee, 0) <= 0
"""

# --------------------------------------------------------- pass export history

TRANSIT_PASS_HISTORY_RUNS_SQL = """
SELECT run_id, count(*) AS passes, count(DISTINCT cardnumber) AS distinct_passes, min(cardnumber) AS first_pass, max(cardnumber) AS last_pass,
  min(run_ts) AS first_logged, max(run_ts) AS last_logged
FROM pass_history GROUP BY 1
"""

_RUNS = "SELECT run_id, min(run_ts) AS at, row_number() OVER (ORDER BY min(run_ts), run_id) AS n FROM pass_history GROUP BY 1"

TRANSIT_PASS_VALIDITY_SQL = f"""
WITH runs AS ({_RUNS}),
listed AS (SELECT DISTINCT h.cardnumber, r.n FROM pass_history h JOIN runs r USING (run_id)),
firsts AS (SELECT * FROM listed l WHERE NOT EXISTS (SELECT 1 FROM listed b WHERE b.cardnumber = l.cardnumber AND b.n = l.n - 1)),
lasts AS (SELECT * FROM listed l WHERE NOT EXISTS (SELECT 1 FROM listed b WHERE b.cardnumber = l.cardnumber AND b.n = l.n + 1)),
stretches AS (SELECT f.cardnumber, f.n AS f, min(l.n) AS l FROM firsts f JOIN lasts l ON l.cardnumber = f.cardnumber AND l.n >= f.n GROUP BY 1, 2)
SELECT s.cardnumber, a.run_id AS first_run, b.run_id AS last_run, s.l - s.f + 1 AS runs, c.run_id AS revoked_by
FROM stretches s JOIN runs a ON a.n = s.f JOIN runs b ON b.n = s.l LEFT JOIN runs c ON c.n = s.l + 1
"""

TRANSIT_PASS_AUDIT_SQL = f"""
WITH runs AS ({_RUNS}),
payers AS (
  SELECT r.run_id, r.at, l.party_key, l.term_code
  FROM runs r JOIN terms t ON r.at BETWEEN t.pass_start AND t.pass_end JOIN ledger l ON l.term_code = t.term_code AND l.entry_ts <= r.at
  WHERE l.detail_code = 'TBUS' GROUP BY ALL HAVING sum(l.amount) > 0),
due AS (
  SELECT DISTINCT y.run_id, '721' || lpad(c.card_number, 8, '0')
    || coalesce(CASE WHEN c.issue_number = '00' THEN '01' ELSE c.issue_number END, '') AS cardnumber
  FROM payers y JOIN parties p USING (party_key)
  JOIN cards c ON lpad(c.card_number, 8, '0') = substring(p.party_id, 2, 9) AND c.issued_ts <= y.at),
sent AS (SELECT DISTINCT run_id, cardnumber FROM pass_history)
SELECT run_id, cardnumber, 'missing' AS problem FROM (SELECT * FROM due EXCEPT SELECT * FROM sent)
UNION ALL
SELECT run_id, cardnumber, 'unearned' AS problem FROM (SELECT * FROM sent EXCEPT SELECT * FROM due)
"""

# ------------------------------------------------------- payment and load audits

DUPLICATE_PAYMENT_AUDIT_SQL = """
WITH p AS (
  SELECT DISTINCT i.invoice_code, i.check_num, i.party_key, i.net_amt, c.date
  FROM invoice_payments i JOIN (SELECT check_num, min(check_date) AS date FROM checks WHERE cancel_ind IS NULL GROUP BY 1) c USING (check_num)
  WHERE i.net_amt > 0)
SELECT DISTINCT a.party_key, a.net_amt, a.invoice_code AS first_invoice, a.check_num AS first_check, a.date AS first_date,
  b.invoice_code AS second_invoice, b.check_num AS second_check, b.date AS second_date, a.invoice_code = b.invoice_code AS same_invoice
FROM p a JOIN p b ON a.net_amt = b.net_amt AND a.check_num <> b.check_num
WHERE (a.date < b.date OR (a.date = b.date AND a.check_num < b.check_num))
  AND (a.invoice_code = b.invoice_code OR (a.party_key = b.party_key AND b.date - a.date <= INTERVAL 30 DAY))
"""

VENDOR_TAX_TOTALS_SQL = """
WITH p AS (
  SELECT i.*, nullif(upper(trim(i.one_time_name)), '') AS payee FROM (SELECT DISTINCT * FROM invoice_payments) i
  WHERE i.invoice_code NOT LIKE 'S%'
    AND i.check_num IN (SELECT check_num FROM checks WHERE cancel_ind IS NULL AND year(check_date) = 2024)),
t AS (
  SELECT CASE WHEN trim(v.tax_id) <> '' THEN v.tax_id END AS tax_id, p.party_key, CASE WHEN p.party_key IS NULL THEN p.payee END AS one_time_name, p.net_amt
  FROM p LEFT JOIN parties v USING (party_key) WHERE p.party_key IS NOT NULL OR p.payee IS NOT NULL)
SELECT tax_id, min(party_key) AS party_key, one_time_name, count(DISTINCT party_key) AS parties, count(*) AS payments,
  CAST(sum(net_amt) AS DECIMAL(27,2)) AS total
FROM t GROUP BY tax_id, CASE WHEN tax_id IS NULL THEN party_key END, one_time_name HAVING sum(net_amt) >= 600
"""

DUPLICATE_VENDORS_SQL = """
WITH RECURSIVE vendors AS (SELECT * FROM parties WHERE len(vendor_profiles) > 0),
shared AS (
  SELECT party_key, 'tax ' || lower(trim(tax_id)) AS value FROM vendors WHERE trim(tax_id) <> ''
  UNION
  SELECT party_key, 'name ' || lower(trim(short_name)) || chr(10) || lower(trim(city)) AS value
  FROM (SELECT party_key, short_name, unnest(vendor_profiles).city AS city FROM vendors) WHERE trim(short_name) <> '' AND trim(city) <> ''),
links AS (SELECT DISTINCT a.party_key AS a, b.party_key AS b FROM shared a JOIN shared b USING (value)),
reached(party_key, other) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.party_key, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT party_key, min(other) AS group_key, count(*) AS vendors FROM reached GROUP BY 1 HAVING count(*) > 1
"""


def _reference(column: str, table: str, target: str) -> str:
    return f"""SELECT '{table}.{column}' AS reference, count(*) AS rows, count(*) - count({column}) AS nulls,
  count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT value FROM ({target}) WHERE value IS NOT NULL)) AS broken FROM {table}"""


BROKEN_REFERENCES_SQL = "\nUNION ALL\n".join(
    [
        _reference("bank_code", "checks", "SELECT code AS value FROM code_values WHERE code_type = 'BANK'"),
        _reference("check_num", "invoice_payments", "SELECT check_num AS value FROM checks"),
        _reference("invoice_code", "invoice_payments", "SELECT invoice_code AS value FROM invoice_lines"),
        _reference("parent_id", "lms_nodes", "SELECT node_id AS value FROM lms_nodes WHERE node_type = 'account'"),
        _reference("party_key", "invoice_payments", "SELECT party_key AS value FROM parties"),
        _reference("party_key", "learners", "SELECT party_key AS value FROM parties"),
        _reference("party_key", "assignments", "SELECT party_key AS value FROM parties"),
        _reference("party_key", "registration_events", "SELECT party_key AS value FROM parties"),
        _reference("party_key", "ledger", "SELECT party_key AS value FROM parties"),
        _reference("sponsor_key", "assignments", "SELECT party_key AS value FROM parties"),
        _reference("term_code", "learners", "SELECT term_code AS value FROM terms"),
        _reference("term_code", "assignments", "SELECT term_code AS value FROM terms"),
        _reference("term_code", "registration_events", "SELECT term_code AS value FROM terms"),
        _reference("term_code", "ledger", "SELECT term_code AS value FROM terms"),
    ]
)

# ------------------------------------------------------------------- streams

REGISTRATION_EVENT_DEDUP_SQL = """
SELECT event_id, event_ts, ingest_ts, party_key, term_code, kind, crn FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, event_ts, kind, crn, term_code, party_key NULLS LAST) AS rn
  FROM registration_events) WHERE rn = 1
"""

LATEST_REGISTRATION_STATE_STREAM_SQL = """
WITH e AS (SELECT * FROM registration_events WHERE party_key IS NOT NULL)
SELECT party_key, term_code, crn, lower(arg_max(kind, (event_ts, event_id))) AS state, max(event_ts) AS last_event_ts,
  count(DISTINCT event_id) AS events
FROM e GROUP BY 1, 2, 3
"""

REGISTRATION_COUNTS_STREAM_SQL = """
SELECT term_code, lower(kind) AS kind, count(DISTINCT event_id) AS events, count(DISTINCT party_key) AS students
FROM registration_events GROUP BY 1, 2
"""


def all_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "fund_labels": FUND_LABELS_SQL,
        "title_case_text": TITLE_CASE_TEXT_SQL,
        "invoice_line_amounts": INVOICE_LINE_AMOUNTS_SQL,
        "payee_display_names": PAYEE_DISPLAY_NAMES_SQL,
        "fund_check_totals": FUND_CHECK_TOTALS_SQL,
        "fund_check_totals_count_once": FUND_CHECK_TOTALS_COUNT_ONCE_SQL,
        "bank_payout_totals": BANK_PAYOUT_TOTALS_SQL,
        "check_register": CHECK_REGISTER_SQL,
        "check_register_count_once": CHECK_REGISTER_COUNT_ONCE_SQL,
        "register_bank_gap": REGISTER_BANK_GAP_SQL,
        "void_checks": VOID_CHECKS_SQL,
        "monthly_fund_spend": MONTHLY_FUND_SPEND_SQL,
        "payee_fund_spend": PAYEE_FUND_SPEND_SQL,
        "reused_check_numbers": REUSED_CHECK_NUMBERS_SQL,
        "unmatched_invoice_payments": UNMATCHED_INVOICE_PAYMENTS_SQL,
        "payment_method_totals": PAYMENT_METHOD_TOTALS_SQL,
        "top_vendors_by_year": TOP_VENDORS_BY_YEAR_SQL,
        "money_mask_text": MONEY_MASK_TEXT_SQL,
        "check_invoice_mismatch": CHECK_INVOICE_MISMATCH_SQL,
        "one_time_payee_variants": ONE_TIME_PAYEE_VARIANTS_SQL,
        "ledger_late_posts": LEDGER_LATE_POSTS_SQL,
        "preferred_emails": PREFERRED_EMAILS_SQL,
        "addresses_as_of": ADDRESSES_AS_OF_SQL,
        "vendor_phone_lines": VENDOR_PHONE_LINES_SQL,
        "vendor_contact_sheet": VENDOR_CONTACT_SHEET_SQL,
        "vendor_payment_methods": VENDOR_PAYMENT_METHODS_SQL,
        "vendor_spend": VENDOR_SPEND_SQL,
        "vendor_spend_count_once": VENDOR_SPEND_COUNT_ONCE_SQL,
        "vendor_spend_legacy": VENDOR_SPEND_LEGACY_SQL,
        "active_pass_terms": ACTIVE_PASS_TERMS_SQL,
        "active_terms_with_lead": ACTIVE_TERMS_WITH_LEAD_SQL,
        "net_fee_payers": NET_FEE_PAYERS_SQL,
        "ledger_by_active_term": LEDGER_BY_ACTIVE_TERM_SQL,
        "pass_numbers": PASS_NUMBERS_SQL,
        "card_holder_ids": CARD_HOLDER_IDS_SQL,
        "unmatched_cards": UNMATCHED_CARDS_SQL,
        "fee_payers_by_term": FEE_PAYERS_BY_TERM_SQL,
        "student_term_balances": STUDENT_TERM_BALANCES_SQL,
        "running_fee_balance": RUNNING_FEE_BALANCE_SQL,
        "ledger_duplicate_rows": LEDGER_DUPLICATE_ROWS_SQL,
        "transit_pass_export": TRANSIT_PASS_EXPORT_SQL,
        "transit_passes_from_ledger_stream": TRANSIT_PASS_EXPORT_SQL,
        "transit_passes_by_attribute": TRANSIT_PASSES_BY_ATTRIBUTE_SQL,
        "open_contract_terms": OPEN_CONTRACT_TERMS_SQL,
        "roster_candidates": ROSTER_CANDIDATES_SQL,
        "unassigned_candidates": UNASSIGNED_CANDIDATES_SQL,
        "roster_null_school_students": ROSTER_NULL_SCHOOL_STUDENTS_SQL,
        "next_priorities": NEXT_PRIORITIES_SQL,
        "assignment_priority_conflicts": ASSIGNMENT_PRIORITY_CONFLICTS_SQL,
        "roster_plan": ROSTER_PLAN_SQL,
        "roster_plan_strict": ROSTER_PLAN_STRICT_SQL,
        "reconcile_roster": RECONCILE_ROSTER_SQL,
        "roster_change_set": ROSTER_CHANGE_SET_SQL,
        "reconcile_roster_on_events": RECONCILE_ROSTER_ON_EVENTS_SQL,
        "removable_accounts": REMOVABLE_ACCOUNTS_SQL,
        "courses_to_move": COURSES_TO_MOVE_SQL,
        "account_depths": ACCOUNT_DEPTHS_SQL,
        "courses_under_subtree": COURSES_UNDER_SUBTREE_SQL,
        "subtree_course_counts": SUBTREE_COURSE_COUNTS_SQL,
        "consolidate_accounts": CONSOLIDATE_ACCOUNTS_SQL,
        "consolidate_accounts_nested": CONSOLIDATE_ACCOUNTS_NESTED_SQL,
        "dangling_lms_nodes": DANGLING_LMS_NODES_SQL,
        "registration_event_dedup": REGISTRATION_EVENT_DEDUP_SQL,
        "latest_registration_state_stream": LATEST_REGISTRATION_STATE_STREAM_SQL,
        "registration_counts_stream": REGISTRATION_COUNTS_STREAM_SQL,
        "student_receivables_aging": STUDENT_RECEIVABLES_AGING_SQL,
        "sponsor_billing": SPONSOR_BILLING_SQL,
        "roster_assignment_history": ROSTER_ASSIGNMENT_HISTORY_SQL,
        "roster_without_registration": ROSTER_WITHOUT_REGISTRATION_SQL,
        "dual_enrolment_outcomes": DUAL_ENROLMENT_OUTCOMES_SQL,
        "enrolment_pace": ENROLMENT_PACE_SQL,
        "registrations_without_fee": REGISTRATIONS_WITHOUT_FEE_SQL,
        "transit_pass_history_runs": TRANSIT_PASS_HISTORY_RUNS_SQL,
        "transit_pass_validity": TRANSIT_PASS_VALIDITY_SQL,
        "transit_pass_audit": TRANSIT_PASS_AUDIT_SQL,
        "duplicate_payment_audit": DUPLICATE_PAYMENT_AUDIT_SQL,
        "vendor_tax_totals": VENDOR_TAX_TOTALS_SQL,
        "duplicate_vendors": DUPLICATE_VENDORS_SQL,
        "broken_references": BROKEN_REFERENCES_SQL,
    }
