"""Constants for the record type codes used in the analyses."""

CATALOGUE_REGISTRATION = 11
REGISTRATIONS = [1, CATALOGUE_REGISTRATION]
VOIDS = [2, 12]
ITEM_LINES = REGISTRATIONS + VOIDS
LINE_TAXES = [4, 14]

SPECIAL_PRICE = 3
LINE_DISCOUNTS = [15, 17]
RECEIPT_DISCOUNTS = [35, 37]
ROUNDING = 38

BONUS_ACCRUAL = 9
BONUS_REFUND = 10
BONUS_PAYMENT = 32
BONUS_PAYMENT_REVERSAL = 33
CARD_STATUS = 27
COUNTER_CHANGE = 57

BANKNOTE_COUNT = 21
EMPLOYEE_ON_DOCUMENT = 26
EMPLOYEE_ON_LINE = 29

PREPAYMENT = 34
NON_FISCAL_PAYMENT = 36
FISCAL_PAYMENT = 40
PAYMENTS = [NON_FISCAL_PAYMENT, FISCAL_PAYMENT]

OPENING = 42
PRINTER_CLOSING = 45
PRINT_GROUP_CLOSING = 49
CLOSING = 55
CANCELLATION = 56
NON_FINANCIAL_CLOSING = 58
DOCUMENT_END_TYPES = [CLOSING, CANCELLATION, NON_FINANCIAL_CLOSING]
VAT = 88

CASH_IN = 50
CASH_OUT = 51
INTERIM_REPORT = 60
SHIFT_CLOSING = 61
SHIFT_OPENING = 62
FISCAL_REPORT = 63
SHIFT_OPENING_DOCUMENT = 64
#: Report types that include the fiscal device's count of unsent documents.
DEVICE_REPORTS = [INTERIM_REPORT, SHIFT_CLOSING, FISCAL_REPORT, SHIFT_OPENING_DOCUMENT]
