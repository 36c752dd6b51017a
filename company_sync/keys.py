"""Key columns of the ERP tables."""

# Book, printed number and type of a stock document. Preserved when the document is copied.
DOCUMENT_KEY = ["talonario", "n_comp", "t_comp"]
# The document key without the book. Detection, the ledger and order links match on these columns only.
DOCUMENT_NUMBER = ["n_comp", "t_comp"]
# Join key between detail rows and their header within a company. Copied documents get a new number.
INTERNAL_KEY = ["tcomp_in_s", "ncomp_in_s"]
# A copied header's original internal key in the source company.
SOURCE_KEY = ["tcomp_in_s", "source_ncomp_in_s"]
LINE_KEY = [*INTERNAL_KEY, "n_rengl_s"]

ORDER_KEY = ["talon_ped", "nro_pedido"]
ORDER_LINE_KEY = [*ORDER_KEY, "n_renglon"]
ORDER_TEXT_KEY = ["talonario", "n_comp", "t_comp", "n_renglon"]
DELIVERY_LINK_KEY = [*LINE_KEY, *ORDER_KEY, "n_reng_ped"]

STOCK_KEY = ["cod_articu", "cod_deposi"]
LOT_STOCK_KEY = [*STOCK_KEY, "n_partida"]
SERIAL_KEY = ["n_partida", "n_serie", "cod_articu"]

# Customer and address code columns in source headers (PARTY_KEY) and destination master data (ADDRESS_KEY).
PARTY_KEY = ["cod_pro_cl", "cod_direccion_entrega"]
ADDRESS_KEY = ["cod_client", "cod_direccion_entrega"]
