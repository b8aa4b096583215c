"""Source file naming conventions, column mappings and output labels."""

from demarc.functions.projection import LambertConic

COUNTRY = "AT"

# Map projection of all geometry and address coordinates.
PROJECTION = LambertConic(
    (46, 49),
    origin_latitude=47.5,
    origin_longitude=13 + 20 / 60,
    origin_x=400_000,
    origin_y=400_000,
)

# State abbreviations in the postal directory, mapped to their English names.
STATE_NAMES = {
    "W": "Vienna",
    "N": "Lower Austria",
    "B": "Burgenland",
    "O": "Upper Austria",
    "Sa": "Salzburg",
    "T": "Tyrol",
    "V": "Vorarlberg",
    "St": "Styria",
    "K": "Carinthia",
}

# Line marker and URL suffix that identify the postal directory link on a landing page.
LINK_MARKER = 'title="PLZ Verzeichnis"'
LINK_SUFFIX = ".xlsx"

# Postal directory sheet name, header-to-column mapping, and flag value for addressable codes.
DIRECTORY_SHEET = "Plz_Anhang"
DIRECTORY_HEADERS = {
    "PLZ": "plz",
    "Ort": "ort",
    "Bundesland": "bundesland",
    "adressierbar": "adressierbar",
}
ADDRESSABLE = "Ja"

# Required headers for each kind of register file, mapped to column names. The code column comes first.
REGISTER_HEADERS = {
    "municipalities": {
        "Municipality Code": "municipality_code",
        "Municipality Name": "municipality",
        "Postal Code of the Municipal": "postal_code",
    },
    "districts": {
        "Pol. District Code": "political_district_code",
        "Political District": "political_district",
        "Federal Province": "state",
    },
    "localities": {
        "Gemeindekennziffer": "municipality_code",
        "Gemeindename": "municipality",
        "Ortschaftsname": "city",
        "Postleitzahl": "postal_codes",
    },
}

# Name of the municipality layer in a boundary archive, and its attribute-to-column mapping.
LAYER_NAME = "GEM_20230101"
LAYER_FIELDS = {"g_id": "municipality_code", "g_name": "municipality"}
