"""Default lookup tables, used when the warehouse does not provide its own."""

# 2021 award chart: (category, off-peak points, standard points, peak points) per night.
AWARD_CHART = [
    (1, 4_500, 7_500, 10_000),
    (2, 9_000, 12_500, 15_000),
    (3, 13_500, 17_500, 20_000),
    (4, 18_000, 25_000, 30_000),
    (5, 27_000, 35_000, 40_000),
    (6, 36_000, 50_000, 60_000),
    (7, 45_000, 60_000, 70_000),
    (8, 63_000, 85_000, 100_000),
]

# Maps the US and Canadian airport codes used in searches to their regions, sorted by code.
SEARCH_REGIONS = {
    "ABQ": "Albuquerque, New Mexico",
    "ANC": "Anchorage, Alaska",
    "ATL": "Atlanta, Georgia",
    "AUS": "Austin, Texas",
    "BNA": "Nashville, Tennessee",
    "BOS": "Boston, Massachusetts",
    "BWI": "Washington DC/Baltimore",
    "CLE": "Cleveland, Ohio",
    "CLT": "Charlotte, North Carolina",
    "CMH": "Columbus, Ohio",
    "CVG": "Cincinnati, Ohio",
    "DEN": "Denver, Colorado",
    "DET": "Detroit, Michigan",
    "DFW": "Dallas, Texas",
    "HNL": "Oahu, Hawaii",
    "IAD": "Washington DC/Baltimore",
    "IAH": "Houston, Texas",
    "JAX": "Jacksonville, Florida",
    "KOA": "Big Island, Hawaii",
    "LAS": "Las Vegas, Nevada",
    "LAX": "Los Angeles, California",
    "LGA": "New York City, New York",
    "LIH": "Kauai, Hawaii",
    "MCO": "Orlando, Florida",
    "MIA": "Miami, Florida",
    "MKE": "Milwaukee, Wisconsin",
    "MSP": "Minneapolis, Minnesota",
    "MSY": "New Orleans, Louisiana",
    "OGG": "Maui, Hawaii",
    "OKC": "Oklahoma City, Oklahoma",
    "ORD": "Chicago, Illinois",
    "PDX": "Portland, Oregon",
    "PHL": "Philadelphia, Pennsylvania",
    "PHX": "Phoenix, Arizona",
    "PIT": "Pittsburgh, Pennsylvania",
    "PSP": "Palm Springs, California",
    "RDU": "Raleigh, North Carolina",
    "SAN": "San Diego, California",
    "SAT": "San Antonio, Texas",
    "SDF": "Louisville, Kentucky",
    "SEA": "Seattle, Washington",
    "SFO": "San Francisco Bay Area, California",
    "SJC": "San Francisco Bay Area, California",
    "SLC": "Salt Lake City, Utah",
    "SMF": "Sacramento, California",
    "STL": "St Louis, Missouri",
    "TPA": "Tampa, Florida",
    "YEG": "Edmonton, Alberta",
    "YOW": "Ottawa, Ontario",
    "YUL": "Montreal, Quebec",
    "YVR": "Vancouver, British Columbia",
    "YYC": "Calgary, Alberta",
    "YYZ": "Toronto, Ontario",
}

# Fallback rows for each optional warehouse table. The default regions have no centre coordinates.
TABLES = {
    "award_chart": AWARD_CHART,
    "search_regions": [
        (code, region, None, None) for code, region in SEARCH_REGIONS.items()
    ],
    "excluded_hotels": [],
    "award_calendar": [],
}
