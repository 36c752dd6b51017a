"""Declared schemas for all datasets. Column names match the ERP's, in lower case."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from company_sync.keys import INTERNAL_KEY, LOT_STOCK_KEY, ORDER_LINE_KEY, STOCK_KEY

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
DECIMAL = DecimalType(22, 7)
TOTAL_DECIMAL = DecimalType(38, 7)


def schema(*column_groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


# Schemas of the ERP datasets.
ERP_SCHEMAS = {
    "doc_header": schema(
        (LONG, "id_sta14"),
        (STRING, "tcomp_in_s ncomp_in_s"),
        (INT, "talonario"),
        (STRING, "n_comp t_comp cod_pro_cl"),
        (LONG, "id_direccion_entrega"),
        (TIMESTAMP, "fecha_mov fecha_ingreso"),
        (STRING, "hora_ingreso usuario estado_mov"),
        (TIMESTAMP, "fecha_anu"),
        (DECIMAL, "importe_to"),
        (
            STRING,
            "filler exportado exp_stock hora lista_rem lote lote_anu mon_cte motivo_rem n_remito",
        ),
        (
            STRING,
            "ncomp_orig nro_sucurs observacio suc_orig tcomp_orig cod_transp hora_comp id_a_renta",
        ),
        (STRING, "doc_electr cod_clasif audit_imp suc_destin t_doc_dte"),
        (STRING, "leyenda1 leyenda2 leyenda3 leyenda4 leyenda5"),
        (
            STRING,
            "t_int_ori n_int_ori usuario_ingreso terminal_ingreso nro_sucursal_destino_remito",
        ),
        (LONG, "id_sta13"),
        (
            DECIMAL,
            "cotiz imp_otimp importe_bo diferencia dcto_clien importe_total_con_impuestos",
        ),
        (DECIMAL, "cantidad_kilos importe_gravado importe_exento imp_iva"),
    ),
    "doc_attachment": schema(
        (INT, "talonario"),
        (STRING, "tcomp_in_s ncomp_in_s"),
        (BINARY, "img_typ"),
        (STRING, "filler"),
    ),
    "doc_line": schema(
        (LONG, "id_sta20"),
        (STRING, "tcomp_in_s ncomp_in_s"),
        (INT, "n_rengl_s"),
        (STRING, "cod_articu cod_deposi tipo_mov"),
        (DECIMAL, "cantidad precio"),
        (TIMESTAMP, "fecha_mov"),
        (LONG, "id_sta11 id_sta14"),
        (
            STRING,
            "filler deposi_dde n_orden_co cod_clasif unidad_medida_seleccionada cod_articu_kit",
        ),
        (STRING, "promocion cod_deposi_ingreso"),
        (INT, "n_rengl_oc rengl_padr talonario_oc"),
        (LONG, "id_medida_stock_2 id_medida_stock id_medida_ventas id_medida_compra"),
        (
            DECIMAL,
            "can_equi_v cant_dev cant_oc cant_pend cant_scrap equivalenc plista_rem ppp_ex ppp_lo",
        ),
        (
            DECIMAL,
            "precio_rem cant_factu dcto_factu cant_dev_2 cant_pend_2 cantidad_2 cant_factu_2",
        ),
        (DECIMAL, "precio_remito_ventas cant_oc_2 precio_adicional_kit"),
    ),
    "lot": schema(
        (STRING, "n_partida"),
        (TIMESTAMP, "fecha fecha_vto"),
        (LONG, "id_sta14"),
        (
            STRING,
            "filler aduana cod_provee comentario id_carpeta n_comp n_despacho pais t_comp",
        ),
        (STRING, "partida_desc_adicional_1 partida_desc_adicional_2"),
        (LONG, "id_cpa01 id_sta13"),
    ),
    "lot_line": schema(
        (STRING, "tcomp_in_s ncomp_in_s"),
        (INT, "n_rengl_s"),
        (STRING, "cod_articu cod_deposi n_partida"),
        (DECIMAL, "cantidad"),
        (LONG, "id_sta09"),
        (STRING, "filler"),
        (DECIMAL, "cantidad_2 cant_dev cant_dev_2"),
    ),
    "serial": schema(
        (
            STRING,
            "n_partida filler comentario n_serie cod_articu cod_deposi desc1 desc2",
        ),
    ),
    "serial_line": schema(
        (STRING, "tcomp_in_s ncomp_in_s"),
        (INT, "n_rengl_s"),
        (
            STRING,
            "cod_articu cod_deposi n_partida filler n_serie desc1 desc2 comentario",
        ),
    ),
    "order_header": schema(
        (INT, "talon_ped"),
        (STRING, "nro_pedido cod_client"),
        (LONG, "id_direccion_entrega"),
        (TIMESTAMP, "fecha_pedi fecha_entr"),
        (STRING, "estado"),
        (DECIMAL, "total_pedi"),
        (INT, "tal_pe_ori"),
        (
            STRING,
            "nro_pe_ori filler aprueba circuito cod_sucurs cod_transp cod_vended comentario",
        ),
        (STRING, "comp_stk cond_vta exportado hora_aprue id_externo"),
        (STRING, "leyenda_1 leyenda_2 leyenda_3 leyenda_4 leyenda_5"),
        (
            STRING,
            "mon_cte n_lista n_remito nro_o_comp nro_sucurs origen reviso_fac reviso_pre reviso_stk",
        ),
        (
            STRING,
            "tipo_asien motivo hora cod_clasif hora_ingreso usuario_ingreso terminal_ingreso",
        ),
        (
            STRING,
            "hora_ultima_modificacion usua_ultima_modificacion term_ultima_modificacion",
        ),
        (STRING, "es_pedido_web web_order_id actividad_comprobante_afip"),
        (STRING, "tipo_documento_pagador numero_documento_pagador"),
        (STRING, "usuario_tienda tienda order_id_tienda nro_oc_comp tienda_que_vende"),
        (INT, "talonario"),
        (LONG, "id_asiento_modelo_gv id_actividad_empresa_afip"),
        (DECIMAL, "cotiz porc_desc total_desc_tienda porcen_desc_tienda"),
        (TIMESTAMP, "fecha_apru fecha_ingreso fecha_ultima_modificacion fecha_o_comp"),
    ),
    "order_line": schema(
        (INT, "talon_ped"),
        (STRING, "nro_pedido"),
        (INT, "n_renglon"),
        (STRING, "cod_articu cod_deposi"),
        (DECIMAL, "cant_pedid cant_pen_d precio"),
        (
            STRING,
            "filler cod_clasif unidad_medida_seleccionada cod_articu_kit promocion kit_completo",
        ),
        (
            STRING,
            "insumo_kit_separado descuento_param usuario_modificacion_precio terminal_modificacion_precio",
        ),
        (INT, "rengl_padr"),
        (
            LONG,
            "id_medida_ventas id_medida_stock_2 id_medida_stock id_nexo_pedidos_renglon_orden",
        ),
        (
            DECIMAL,
            "can_equi_v cant_a_des cant_a_fac cant_pen_f descuento pen_rem_fc pen_fac_re",
        ),
        (
            DECIMAL,
            "cant_a_des_2 cant_a_fac_2 cant_pedid_2 cant_pen_d_2 cant_pen_f_2 pen_rem_fc_2 pen_fac_re_2",
        ),
        (DECIMAL, "precio_adicional_kit precio_lista precio_bonif"),
        (
            DECIMAL,
            "cant_a_des_exportada cant_a_fac_exportada cant_a_des_2_exportada cant_a_fac_2_exportada",
        ),
        (TIMESTAMP, "precio_fecha fecha_modificacion_precio"),
    ),
    "order_text": schema(
        (INT, "talonario"),
        (STRING, "filler n_comp t_comp"),
        (INT, "n_renglon"),
        (STRING, "descrip cod_modelo desc_adic"),
    ),
    "delivery_link": schema(
        (INT, "talon_ped"),
        (STRING, "nro_pedido tcomp_in_s ncomp_in_s"),
        (INT, "n_rengl_s n_reng_ped"),
        (DECIMAL, "cant_rem cantidad_pedido"),
        (TIMESTAMP, "fecha_ped fecha_rem"),
        (STRING, "filler"),
        (DECIMAL, "cantidad_rem_2 cantidad_pedido_2"),
    ),
    "order_doc_link": schema(
        (INT, "talon_ped"),
        (STRING, "nro_pedido filler n_comp t_comp cod_client"),
        (TIMESTAMP, "fecha_pedi"),
    ),
    "article": schema((STRING, "cod_articu"), (LONG, "id_sta11")),
    "warehouse": schema((STRING, "cod_sucurs")),
    "customer": schema((STRING, "cod_client razon_soci")),
    "address": schema(
        (LONG, "id_direccion_entrega"), (STRING, "cod_cliente cod_direccion_entrega")
    ),
    "stock": schema((STRING, "cod_articu cod_deposi"), (DECIMAL, "cant_stock")),
    "lot_stock": schema(
        (STRING, "cod_articu cod_deposi n_partida"), (DECIMAL, "cantidad")
    ),
    "error_ledger": schema(
        (INT, "talonario"), (STRING, "n_comp t_comp"), (TIMESTAMP, "fecha")
    ),
}

# Schemas of the datasets that batch jobs write alongside the destination's ERP datasets.
JOB_SCHEMAS = {
    "run_log": schema(
        (INT, "talonario"), (STRING, "n_comp t_comp line"), (TIMESTAMP, "run_time")
    ),
    "outbox": schema(
        (INT, "talonario"),
        (STRING, "n_comp t_comp recipient subject body"),
        (TIMESTAMP, "run_time"),
        (STRING, "notice_id"),
    ),
    "notice_offers": schema((STRING, "notice_id"), (TIMESTAMP, "offered_at")),
    "notice_deliveries": schema((STRING, "notice_id"), (TIMESTAMP, "sent_at")),
    "run_trace": schema(
        (INT, "run_no"),
        (TIMESTAMP, "run_time"),
        (STRING, "source_name order_books document_type recipients"),
        (
            LONG,
            "n_pending n_valid n_rejected_new n_rejected_known rows_inserted rows_updated",
        ),
    ),
    "run_changes": schema(
        (INT, "run_no"), (STRING, "dataset"), (LONG, "rows_inserted rows_updated")
    ),
    "ledger_resets": schema((DATE, "reset_date")),
    "stock_postings": schema((INT, "run_no"), (STRING, "dataset")),
}

# Schemas of the datasets maintained by the streaming jobs.
STREAM_SCHEMAS = {
    "pending_queue": schema(
        (STRING, "tcomp_in_s ncomp_in_s"),
        (INT, "talonario"),
        (STRING, "n_comp t_comp tiene_errores"),
    ),
    "unlinked_notes": schema(
        (STRING, "tcomp_in_s ncomp_in_s"), (INT, "talonario"), (STRING, "n_comp t_comp")
    ),
    "early_links": schema((STRING, "tcomp_in_s ncomp_in_s")),
    "waiting_links": schema((STRING, "tcomp_in_s ncomp_in_s"), (INT, "talon_ped")),
    "line_quarantine": schema(
        (LONG, "id_sta20"),
        (STRING, "tcomp_in_s ncomp_in_s cod_articu cod_deposi"),
        (BOOLEAN, "missing_article missing_warehouse"),
    ),
    "daily_notices": schema(
        (STRING, "n_comp t_comp"), (DATE, "notice_date"), (TIMESTAMP, "notified_at")
    ),
    "live_stock": schema(
        (STRING, "cod_articu cod_deposi"),
        (TOTAL_DECIMAL, "saldo"),
        (LONG, "n_movements"),
        (TIMESTAMP, "last_fecha_mov"),
    ),
    "live_lot_stock": schema(
        (STRING, "cod_articu cod_deposi n_partida"), (TOTAL_DECIMAL, "saldo")
    ),
    "seen_directions": schema(
        (STRING, "tcomp_in_s ncomp_in_s"), (INT, "n_rengl_s"), (LONG, "direction")
    ),
    "seen_lot_lines": schema(
        (STRING, "tcomp_in_s ncomp_in_s"),
        (INT, "n_rengl_s"),
        (STRING, "cod_articu cod_deposi n_partida"),
        (DECIMAL, "cantidad"),
    ),
}

SCHEMAS = {**ERP_SCHEMAS, **JOB_SCHEMAS, **STREAM_SCHEMAS}

# Surrogate key column of each dataset that has one.
ID_COLUMNS = {"doc_header": "id_sta14", "doc_line": "id_sta20", "lot_line": "id_sta09"}
MASTER_DATASETS = ("article", "warehouse", "customer", "address")

# Key columns of each dataset that supports revisions (upserts and deletes by key).
REVISION_KEYS = {
    **dict.fromkeys(
        ("doc_header", "doc_line", "lot_line", "serial_line", "delivery_link"),
        INTERNAL_KEY,
    ),
    **dict.fromkeys(("stock", "live_stock"), STOCK_KEY),
    **dict.fromkeys(("lot_stock", "live_lot_stock"), LOT_STOCK_KEY),
    "order_line": ORDER_LINE_KEY,
}


def get_columns(dataset: str) -> list[str]:
    """Return a dataset's declared column names in schema order."""
    return SCHEMAS[dataset].fieldNames()
