"""DataFrame-to-DataFrame building blocks, one module per workload.

* ``payables`` - check register, fund subtotals, bank totals, payables analytics.
* ``vendors`` - vendor spend, preferred emails, addresses as of a date, contact sheets.
* ``transit`` - active terms, fee payers, pass numbers and exports, ledger analytics.
* ``roster`` - sponsored-contract roster plan, reconciliation and change set.
* ``hierarchy`` - course-site account tree walks and consolidation.
* ``receivables`` - unpaid charges by age and sponsor bills.
* ``enrolment`` - roster history, course registrations and what became of students.
* ``pass_history`` - what past pass exports sent, and whether they were right.
* ``payment_audit`` - debts paid twice and yearly totals per taxpayer.
* ``vendor_matching`` - doubled vendors and one-time payees who are registered already.
* ``references`` - reference columns whose values point to nothing.
* ``graph`` - connected components.
* ``common`` - typed literals and small shared expressions.
"""
