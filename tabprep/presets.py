"""Column roles of the house-record tables.

The lists below must match the column names of the house snapshots exactly; they
are the housing preset that the workflows pass to the generic operators.
"""

from __future__ import annotations

# The 24 sparse house columns that the regression jobs never use, in the order
# the cleaning step lists them.
SPARSE_COLUMNS = [
    "buildingclasstypeid",
    "finishedsquarefeet13",
    "basementsqft",
    "storytypeid",
    "yardbuildingsqft26",
    "architecturalstyletypeid",
    "typeconstructiontypeid",
    "finishedsquarefeet6",
    "pooltypeid10",
    "decktypeid",
    "pooltypeid2",
    "hashottuborspa",
    "yardbuildingsqft17",
    "taxdelinquencyflag",
    "finishedsquarefeet15",
    "finishedfloor1squarefeet",
    "finishedsquarefeet50",
    "threequarterbathnbr",
    "pooltypeid7",
    "poolcnt",
    "numberofstories",
    "airconditioningtypeid",
    "garagecarcnt",
    "regionidneighborhood",
]

# The 21 numeric features that are filled with their mean, in list order.
MEAN_FILL_COLUMNS = [
    "bathroomcnt",
    "bedroomcnt",
    "calculatedbathnbr",
    "calculatedfinishedsquarefeet",
    "finishedsquarefeet12",
    "fireplacecnt",
    "fullbathcnt",
    "garagetotalsqft",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "poolsizesum",
    "roomcnt",
    "unitcnt",
    "yearbuilt",
    "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "assessmentyear",
    "landtaxvaluedollarcnt",
    "taxamount",
    "taxdelinquencyyear",
]

# Sparse counts that the regression also uses when they are present.
OPTIONAL_FEATURES = ["garagecarcnt", "numberofstories", "poolcnt"]

# The 24 regression features: the mean-filled numerics first, then the optional ones.
REGRESSION_FEATURES = MEAN_FILL_COLUMNS + OPTIONAL_FEATURES

# The six categorical codes used as classifier inputs and sentinel-filled.
CATEGORY_COLUMNS = [
    "buildingqualitytypeid",
    "heatingorsystemtypeid",
    "propertylandusetypeid",
    "regionidcity",
    "regionidzip",
    "regionidcounty",
]

# Columns without predictive use: county codes, census tracts and free text.
UNUSABLE_COLUMNS = [
    "fips",
    "rawcensustractandblock",
    "censustractandblock",
    "propertycountylandusecode",
    "propertyzoningdesc",
]

# Outcome columns of the sale tables; never features of an imputer.
OUTCOME_COLUMNS = ["logerror", "transactiondate"]

# Fixed defaults for flags and counts where a missing value means "none".
BOOLEAN_DEFAULTS = {"fireplaceflag": False, "taxdelinquencyflag": False}
ZERO_DEFAULT_COLUMNS = ["fireplacecnt", "poolsizesum", "taxdelinquencyyear", "garagetotalsqft"]
ONE_DEFAULT_COLUMNS = ["unitcnt"]

# Code used to turn a missing category into a level of its own.
SENTINEL_CODE = 404

# Null share above which a column counts as too sparse to keep.
SPARSE_THRESHOLD = 0.60

PARCEL_KEY = "parcelid"
LABEL = "logerror"
SALE_DATE = "transactiondate"
TREE_TARGET = "buildingqualitytypeid"


def code_column_rule(name: str, key: str = PARCEL_KEY) -> bool:
    """Name rule for category codes: contains ``id`` and is not the parcel key."""
    return "id" in name and name != key
