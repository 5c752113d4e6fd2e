"""Reference SQL of the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the operator code is a DuckDB query over the
stored and landed tables registered as views under their table names. The
test suite runs them and compares their rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Jobs that return some of the columns of parse_listings.
LISTING_COLUMNS_OF = {
    "extract_auction_date": "date",
    "extract_colors": "exterior_color, interior_color",
    "extract_detail_fields": "vin, drivetrain, body_style",
    "extract_location": "location",
    "extract_make": "make",
    "extract_mileage": "mileage",
    "extract_model": "model",
    "extract_model_year": "year",
    "extract_num_bids": "num_bids",
    "extract_sale_result": "price, sold_type",
    "flag_reserve": "y_n_reserve",
    "normalize_engine": "engine",
    "normalize_title_status": "title_status",
    "normalize_transmission": "transmission",
}


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text: the SQL files of the operators package, and columns of parse_listings."""
    folder = resources.files("hammerprice.operators") / "sql"
    found = {entry.name[:-4]: entry.read_text() for entry in folder.iterdir() if entry.name.endswith(".sql")}
    # Some queries build on the result of another.
    for base in ("parse_listings", "training_set_with_market", "load_requests", "load_valuations", "lookup_valuations", "prepare_requests"):
        found = {job: sql.replace(f"{{{base}}}", found[base]) for job, sql in found.items()}
    return found | {job: f"SELECT fetch_id, {columns} FROM (\n{found['parse_listings']}\n)"
                    for job, columns in LISTING_COLUMNS_OF.items()}
