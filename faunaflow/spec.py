"""Declarative knowledge of the wildlife-observation feed.

Everything that is specific to the remote API lives here: table names, the
repair marker, the member lists of the observation record and the labels of
the nest-counter rendering.  Operators elsewhere take these lists as
arguments, so a feed with other members only needs a new spec.
"""

from __future__ import annotations

# The ten remote tables, in the order the loader visits them.
DIMENSION_TABLES = (
    "entities",
    "export_organizations",
    "families",
    "grids",
    "local_admin_units",
    "places",
    "species",
    "taxo_groups",
    "territorial_units",
)
OBSERVATIONS = "observations"
ALL_TABLES = DIMENSION_TABLES + (OBSERVATIONS,)

# Dimensions whose repeated ids are purged (every copy removed).
PURGED_TABLES = ("places", "species")

# Primary key member of each loaded table.
TABLE_KEYS = {t: "id" for t in DIMENSION_TABLES}
TABLE_KEYS[OBSERVATIONS] = "id_sighting"

# The API sometimes sends a comment member without a value; this exact text is
# replaced before parsing so that the page decodes.
REPAIR_NEEDLE = '"comment": ,'
REPAIR_MARKER = "!!!Commentaire supprimé car caractère incorrect"
REPAIR_REPLACEMENT = '"comment": "' + REPAIR_MARKER + '",'

# Municipality code members that default to '0' when present but empty.
BLANK_CODE_MEMBERS = ("insee", "county")

# Default time zone of the sighting year (the service is French).
DEFAULT_TZ = "Europe/Paris"

# Observer members stamped with an ISO 8601 text in an '@ISO8601' member,
# and the output column each one feeds.
OBSERVER_STAMPS = {
    "insert_date": "insert_date",
    "update_date": "update_date",
    "export_date": "export_date",
    "timing": "timing_date",
}

# Free-text members cleaned of control characters and double quotes.
SANITIZED_MEMBERS = ("comment", "hidden_comment")

# Keys of the mortality block, in the order of the stored columns.
MORTALITY_KEYS = (
    "cause", "time_found", "comment", "electric_cause", "trap",
    "trap_circonstances", "capture", "electric_line_type",
    "electric_line_configuration", "electric_line_configuration_neutralised",
    "electric_hta_pylon_id", "fishing_collected", "fishing_condition",
    "fishing_mark", "fishing_foreign_body", "recipient", "radio",
    "collision_road_type", "collision_track_id", "collision_km_point",
    "collision_near_element", "predation", "response", "poison", "pollution",
)

# Keys of the colony block.
COLONY_KEYS = ("nests", "occupied_nests", "nests_is_min", "nests_is_max", "couples")

# Labels written before each value of the extended colony rendering.  These are
# the service's historical labels: six have no '=' and the occupied natural
# nests counter reuses the natural nests label.
COLONY_EXTENDED_LABELS = {
    "couples": ",couples=",
    "nests": ",nests",
    "nests_is_min": ",nests_is_min",
    "nests_is_max": ",nests_is_max",
    "occupied_nests": ",occupied_nests",
    "nb_natural_nests": ",nb_natural_nests=",
    "nb_natural_nests_is_min": ",nb_natural_nests_is_min",
    "nb_natural_nests_is_max": ",nb_natural_nests_is_max",
    "nb_natural_occup_nests": ",nb_natural_nests=",
    "nb_natural_other_species_nests": ",nb_natural_other_species_nests=",
    "nb_natural_destructed_nests": ",nb_natural_destructed_nests=",
    "nb_artificial_nests": ",nb_artificial_nests=",
    "nb_artificial_nests_is_min": ",nb_artificial_nests_is_min=",
    "nb_artificial_nests_is_max": ",nb_artificial_nests_is_max=",
    "nb_artificial_occup_nests": ",nb_artificial_occup_nests=",
    "nb_artificial_other_species_nests": ",nb_artificial_other_species_nests=",
    "nb_artificial_destructed_nests": ",nb_artificial_destructed_nests=",
    "nb_construction_nests": ",nb_construction_nests=",
}

# Members of a detail that are rendered, and whether the value is the member
# itself (count) or its '@id'.
DETAIL_MEMBERS = ("count", "age", "sex", "condition", "distance", "section")

# Form header members copied to each sighting of the form.
FORM_HEADER = ("id_form_universal", "time_start", "time_stop")

# Scalar observer members kept as columns: output column -> (member, type).
OBSERVER_SCALARS = (
    ("id_observer", "@id", "bigint"),
    ("observer_name", "name", "string"),
    ("observer_coord_lat", "coord_lat", "double"),
    ("observer_coord_lon", "coord_lon", "double"),
    ("id_sighting", "id_sighting", "bigint"),
    ("altitude", "altitude", "int"),
    ("precision", "precision", "string"),
    ("atlas_grid_name", "atlas_grid_name", "string"),
    ("atlas_code", "atlas_code", "string"),
    ("count", "count", "int"),
    ("count_string", "count_string", "string"),
    ("estimation_code", "estimation_code", "string"),
    ("flight_number", "flight_number", "int"),
    ("has_death", "has_death", "int"),
    ("project_code", "project_code", "string"),
    ("project_name", "project_name", "string"),
    ("admin_hidden", "admin_hidden", "int"),
    ("admin_hidden_type", "admin_hidden_type", "string"),
    ("hidden", "hidden", "int"),
    ("entity", "entity", "string"),
    ("project", "project", "int"),
    ("comment", "comment", "string"),
    ("hidden_comment", "hidden_comment", "string"),
    ("committees_validation", "committees_validation", "string"),
)

# Lambert-93 (EPSG:2154): Lambert conformal conic on GRS 80, parallels 44 and
# 49 N, origin 46.5 N 3 E, false origin (700000, 6600000).  Derived constants:
# first eccentricity, cone constant, scale constant and the northing of the pole.
L93_E = 0.08181919104281579
L93_N = 0.725607765053269
L93_C = 11754255.426096005
L93_YS = 12655612.04987599
L93_X0 = 700000.0
L93_LON0_DEG = 3.0
L93_SRID = 2154
