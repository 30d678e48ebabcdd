"""Declared schemas of the warehouse tables and their constraints.

A :class:`TableSpec` names a table's columns and types, its key and the
rules the relational warehouse enforces: NOT NULL columns, maximum text
lengths in characters, and numeric columns whose values must fit a
narrower declared type.  Loads check a batch against the spec before
writing and conform it to the declared types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_COLUMNS = ("date_chargement", "date_modification")


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: str
    not_null: tuple[str, ...] = ()
    max_length: tuple[tuple[str, int], ...] = ()
    ranges: tuple[tuple[str, str], ...] = ()
    audit: tuple[str, ...] = field(default=AUDIT_COLUMNS)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def business_columns(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.audit]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(", ".join(f"{c} {t}" for c, t in self.columns))

    def empty(self, spark: SparkSession) -> DataFrame:
        """An empty frame with the declared schema (the table before a first load)."""
        return spark.createDataFrame([], self.struct())

    def conform(self, df: DataFrame) -> DataFrame:
        """Project onto the declared columns and types.

        Absent columns become NULL, extra columns are dropped, and values are
        narrowed with ``try_cast`` so that an out-of-range value becomes NULL
        instead of failing; :func:`nightload.operators.constraints` reports
        such values before any write.
        """
        present = set(df.columns)
        cols = []
        for c, t in self.columns:
            src = F.col(c) if c in present else F.lit(None)
            cols.append(src.try_cast(t).alias(c))
        return df.select(*cols)


FACT_VENTES = TableSpec(
    name="fact_ventes",
    columns=(
        ("vente_id", "bigint"),
        ("date_vente", "date"),
        ("produit_id", "bigint"),
        ("client_id", "bigint"),
        ("quantite", "int"),
        ("prix_unitaire", "decimal(10,2)"),
        ("canal", "string"),
        ("montant_total", "decimal(12,2)"),
        ("date_chargement", "timestamp_ntz"),
        ("date_modification", "timestamp_ntz"),
    ),
    key="vente_id",
    not_null=("vente_id", "date_vente", "quantite", "prix_unitaire", "canal"),
    max_length=(("canal", 50),),
    ranges=(
        ("produit_id", "int"),
        ("client_id", "int"),
        ("quantite", "int"),
        ("prix_unitaire", "decimal(10,2)"),
        ("montant_total", "decimal(12,2)"),
    ),
)

DIM_CLIENTS = TableSpec(
    name="dim_clients",
    columns=(
        ("client_id", "bigint"),
        ("nom", "string"),
        ("email", "string"),
        ("telephone", "string"),
        ("adresse", "string"),
        ("ville", "string"),
        ("code_postal", "string"),
        ("pays", "string"),
        ("date_inscription", "date"),
        ("statut", "string"),
        ("date_chargement", "timestamp_ntz"),
        ("date_modification", "timestamp_ntz"),
    ),
    key="client_id",
    not_null=("client_id", "nom"),
    max_length=(
        ("nom", 255),
        ("email", 255),
        ("telephone", 20),
        ("adresse", 255),
        ("code_postal", 10),
        ("pays", 100),
        ("statut", 20),
    ),
    ranges=(("client_id", "int"),),
)

DIM_PRODUITS = TableSpec(
    name="dim_produits",
    columns=(
        ("produit_id", "bigint"),
        ("nom", "string"),
        ("categorie", "string"),
        ("prix_catalogue", "decimal(10,2)"),
        ("fournisseur", "string"),
        ("actif", "boolean"),
        ("quantite_total_stock", "int"),
        ("valeur_stock", "decimal(15,2)"),
        ("entrepots_concernes", "string"),
        ("date_chargement", "timestamp_ntz"),
        ("date_modification", "timestamp_ntz"),
    ),
    key="produit_id",
    not_null=("produit_id", "nom"),
    max_length=(("nom", 255), ("categorie", 100), ("fournisseur", 255)),
    ranges=(
        ("produit_id", "int"),
        ("quantite_total_stock", "int"),
        ("prix_catalogue", "decimal(10,2)"),
        ("valeur_stock", "decimal(15,2)"),
    ),
)

SPECS = {s.name: s for s in (FACT_VENTES, DIM_CLIENTS, DIM_PRODUITS)}
