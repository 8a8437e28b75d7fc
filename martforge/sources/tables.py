"""Declared schemas of the raw source tables and a typed Parquet reader.

Schemas are declared, never inferred: a reader that receives a file of another shape
fails instead of silently re-typing a column.  Column order is the source order, which
positional CSV loads rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, TS, D, B = StringType(), LongType(), IntegerType(), TimestampNTZType(), DateType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    # Shop (e-commerce)
    "shop_users": _schema(("id", L), ("email", S), ("first_name", S), ("last_name", S),
                          ("country", S), ("plan_type", S), ("created_at", TS),
                          ("last_login", TS), ("is_active", B)),
    "shop_products": _schema(("id", L), ("merchant_id", L), ("name", S), ("description", S),
                             ("category", S), ("price", MONEY), ("stock_quantity", I),
                             ("created_at", TS), ("updated_at", TS)),
    "shop_orders": _schema(("id", L), ("user_id", L), ("created_at", TS), ("total_amount", MONEY),
                           ("status", S), ("country", S), ("payment_method", S)),
    "shop_order_items": _schema(("id", L), ("order_id", L), ("product_id", L), ("quantity", I),
                                ("unit_price", MONEY), ("line_total", MONEY)),
    "shop_events": _schema(("id", L), ("user_id", L), ("event_type", S), ("event_ts", TS),
                           ("metadata", S)),
    # Hospital
    "wards": _schema(("id", L), ("nom_service", S), ("capacite_lits", I), ("responsable", S),
                     ("etage", I), ("date_creation", TS)),
    "patient_extracts": _schema(("id", L), ("nom", S), ("prenom", S), ("date_naissance", D),
                                ("adresse", S), ("mutuelle", S), ("telephone", S), ("email", S),
                                ("date_creation", TS), ("date_modification", TS),
                                ("_extracted_at", TS), ("_source_system", S),
                                ("_extraction_batch_id", S)),
    "admissions": _schema(("id", L), ("patient_id", L), ("service_id", L), ("date_entree", TS),
                          ("date_sortie", TS), ("score_gravite", I), ("motif", S),
                          ("cout_total", MONEY)),
    "drug_stocks": _schema(("id", L), ("nom_medicament", S), ("quantite", I), ("seuil_alerte", I),
                           ("prix_unitaire", MONEY), ("date_peremption", D), ("fournisseur", S),
                           ("date_derniere_commande", D), ("date_creation", TS)),
    # Retail (lakehouse and star)
    "retail_customers": _schema(("client_id", L), ("nom", S), ("prenom", S), ("email", S),
                                ("ville", S), ("segment", S), ("date_inscription", D),
                                ("created_at", TS), ("updated_at", TS), ("extract_date", D)),
    "retail_products": _schema(("produit_id", L), ("nom_produit", S), ("categorie", S),
                               ("prix_unitaire", MONEY), ("cout_achat", MONEY),
                               ("created_at", TS), ("updated_at", TS)),
    "retail_lines": _schema(("id_ligne", L), ("id_commande", L), ("client_id", L),
                            ("produit_id", L), ("date_vente", TS), ("quantite", I),
                            ("prix_unitaire", MONEY), ("montant_total", MONEY),
                            ("created_at", TS)),
}

# The ten patient columns of the operational table, without the three extract audit columns.
PATIENT_COLUMNS = [f.name for f in SCHEMAS["patient_extracts"].fields[:10]]
EXTRACT_AUDIT_COLUMNS = ["_extracted_at", "_source_system", "_extraction_batch_id"]

# Columns the source schemas declare NOT NULL, per table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "shop_users": ["id", "email"],
    "shop_products": ["id", "merchant_id", "name", "price"],
    "shop_orders": ["id", "user_id", "total_amount"],
    "shop_order_items": ["id", "order_id", "product_id", "quantity", "unit_price", "line_total"],
    "shop_events": ["id", "event_type"],
    "wards": ["id", "nom_service", "capacite_lits"],
    "patient_extracts": ["id", "nom", "prenom", "date_naissance"],
    "admissions": ["id", "patient_id", "service_id", "date_entree"],
    "drug_stocks": ["id", "nom_medicament", "quantite", "seuil_alerte", "prix_unitaire"],
    "retail_customers": ["client_id", "nom", "prenom", "email"],
    "retail_products": ["produit_id", "nom_produit", "prix_unitaire"],
    "retail_lines": ["id_ligne", "quantite", "montant_total"],
}

# Declared foreign keys: (child table, column, parent table, parent column).
RELATIONSHIPS: list[tuple[str, str, str, str]] = [
    ("shop_orders", "user_id", "shop_users", "id"),
    ("shop_order_items", "order_id", "shop_orders", "id"),
    ("shop_order_items", "product_id", "shop_products", "id"),
    ("admissions", "patient_id", "patient_extracts", "id"),
    ("admissions", "service_id", "wards", "id"),
    ("retail_lines", "client_id", "retail_customers", "client_id"),
    ("retail_lines", "produit_id", "retail_products", "produit_id"),
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``<root>/<name>.parquet`` with its declared schema.

    A file without a declared column would otherwise read as NULLs; it raises an error instead.
    """
    declared = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    missing = set(declared.columns) - set(spark.read.parquet(table_path(root, name)).columns)
    if missing:
        raise ValueError(f"{name} lacks the columns {sorted(missing)}")
    return declared


class SourceTables:
    """Lazy accessor for the source tables of one folder: ``src.shop_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
