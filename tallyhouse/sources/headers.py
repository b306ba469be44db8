"""Mapping of resellers' French and English header variants to canonical column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold, strip

# The agreed aliases for each feed column, in normalised form.
HEADER_ALIASES = {
    "order_no": (
        "cmd",
        "commande_num",
        "commande_numero",
        "num_cmd",
        "num_commande",
        "numero_commande",
        "numero_de_commande",
        "n°_commande",
        "order_number",
    ),
    "order_date": ("commande_date", "date", "date_commande", "date_de_commande"),
    "reseller_id": ("id_revendeur", "revendeur", "revendeur_id"),
    "region_id": ("id_region", "region", "zone"),
    "product_id": (
        "article",
        "article_id",
        "id_pdt",
        "id_produit",
        "produit",
        "produit_id",
    ),
    "quantity": ("qte", "qty", "quantite"),
    "unit_price": ("prix", "prix_unitaire", "pu", "unit_cost"),
}


def normalize_header(name: Column) -> Column:
    """Trim a header, remove its accents, lower-case it and replace spaces with underscores."""
    # Fast path: trimming and accent folding are slow, and most headers are ASCII words that need neither.
    folded = F.when(
        name.rlike(r"\A[!-~]++(?: ++[!-~]++)*+\z"), F.lower(name)
    ).otherwise(fold(strip(name)))
    return F.replace(folded, F.lit(" "), F.lit("_"))


def resolve_headers(headers: Column) -> Column:
    """Map each header in an array to its canonical feed column, falling back to its normalised name."""
    entries = ",".join(
        f"{alias}:{column}"
        for column, aliases in HEADER_ALIASES.items()
        for alias in aliases
    )
    alias_map = F.str_to_map(F.lit(entries))
    normalized = F.transform(headers, normalize_header)
    return F.transform(
        normalized, lambda name: F.coalesce(F.try_element_at(alias_map, name), name)
    )
