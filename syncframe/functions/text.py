"""Text rules of the source extract and of the tracker mapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Job status labels produced from the document state (values are hashed and sent).
CLOSED = "Chiusa"
SUSPENDED = "Sospesa"
OPEN = "Aperta"

# Billing status labels: fully invoiced, part-invoiced, still to invoice.
INVOICED = "Fatturato"
PART_INVOICED = "Acconto"
TO_INVOICE = "Da fatturare"


def blank_if_null(c: Column) -> Column:
    """The value as text, ``''`` when NULL."""
    return F.coalesce(c.cast("string"), F.lit(""))


def has_non_space(c: Column) -> Column:
    """True when the text holds a character other than a space (NULL counts as none)."""
    return F.coalesce(F.length(F.rtrim(c)) > 0, F.lit(False))


def job_number(prefix: Column, serial_no: Column) -> Column:
    """``prefix/serial`` when the prefix is not blank, else the serial alone (NULL if absent)."""
    serial = serial_no.cast("string")
    return F.when(has_non_space(prefix), F.concat(prefix, F.lit("/"), blank_if_null(serial))).otherwise(serial)


def street_line(street_prefix: Column, street: Column) -> Column:
    """Prefix, one space, street; NULLs as ``''``, so a missing site gives a lone space."""
    return F.concat(blank_if_null(street_prefix), F.lit(" "), blank_if_null(street))


def admin_name(name: Column, external_name: Column, use_external_name: bool = False) -> Column:
    """Administrator name without trailing spaces, ``''`` when NULL.

    The source query's fallback to the external name is unreachable (a literal
    space comes first), so it is off by default; ``use_external_name`` turns it on.
    """
    chosen = F.coalesce(name, external_name) if use_external_name else name
    return blank_if_null(F.rtrim(chosen))


def job_status(doc_state: Column) -> Column:
    """Document state 4 is closed, 5 suspended, anything else open."""
    return F.when(doc_state == 4, F.lit(CLOSED)).when(doc_state == 5, F.lit(SUSPENDED)).otherwise(F.lit(OPEN))


def billing_status(invoiced: Column, invoice_total: Column) -> Column:
    """Flag 1 is fully invoiced; else a positive invoice total is part-invoiced; else to invoice."""
    return (
        F.when(invoiced == 1, F.lit(INVOICED))
        .when(invoice_total > 0, F.lit(PART_INVOICED))
        .otherwise(F.lit(TO_INVOICE))
    )


def xml_escape(c: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` as XML text does (``&`` first)."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def address_block(name: Column, street: Column, postcode: Column, province: Column) -> Column:
    """``{name}\\n{street}, {postcode}, {province}``."""
    return F.concat(name, F.lit("\n"), street, F.lit(", "), postcode, F.lit(", "), province)


def contact_block(name: Column, phone: Column, mobile: Column, emails: Column) -> Column:
    """Administrator name, phone, mobile and e-mails on four lines; empty lines stay."""
    return F.concat_ws("\n", blank_if_null(name), blank_if_null(phone), blank_if_null(mobile), blank_if_null(emails))
