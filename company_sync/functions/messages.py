"""Message templates and formatting for log lines and notifications."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recipients are familiar with these Spanish messages and rely on them in their email filters.
SUBJECT = "Error al sincronizar remito"
REJECTION_HEADING = "Hay errores en el remito "
ERROR_MESSAGES = {
    "article": "Los artículos %s del remito NO existen en la empresa A",
    "warehouse": "El deposito %s del remito NO existen en la empresa A",
    "customer": "El cliente %s del remito NO existen en la empresa A",
    "customer_not_in_source": "El cliente %s del remito NO existen en la empresa B",
    "address": "La dirección con codigo %s del cliente %s del remito NO existen en la empresa A",
}
STORAGE_FAILURE_MESSAGE = (
    "Hay errores de conexion: ",
    "Error de conexión, comuniquese con su administrador de base de datos",
)
GENERAL_FAILURE_MESSAGE = ("Hay errores generales: ", "Error en el codigo")
LINE_BREAK = "<br>"
CLOSING = "<br><br>Saludos"


def error_message() -> Column:
    """Build the error message from the ``error_code``, ``detail`` and ``cod_client`` columns."""
    return F.coalesce(
        *(
            F.when(
                F.col("error_code") == code,
                F.format_string(template, "detail", "cod_client"),
            )
            for code, template in ERROR_MESSAGES.items()
        )
    )


def rejection_heading() -> Column:
    """Build the heading for a rejected document's log line and notification."""
    return F.concat(F.lit(REJECTION_HEADING), "n_comp")


def format_notification_body(heading: Column, messages: Column) -> Column:
    """Join the heading, the message or array of messages, and the closing with line breaks."""
    return F.concat_ws(LINE_BREAK, heading, messages, F.lit(CLOSING))


def format_log_line(timestamp: datetime, text: Column) -> Column:
    """Prefix `text` with a millisecond-precision timestamp."""
    return F.concat(
        F.lit(f"{timestamp:%d/%m/%Y %H:%M:%S}.{timestamp.microsecond // 1000:03d} - "),
        text,
    )
