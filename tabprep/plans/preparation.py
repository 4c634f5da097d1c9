"""Preparing new sales with rules learnt on earlier ones, and raw CSV files in one run.

The rules are apart from the table they were learnt on, so that live scoring can use them:
no new row changes how another one is filled.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabprep import presets as P
from tabprep.functions.random import number_copies
from tabprep.operators.impute import (
    MeanFill,
    TreeFill,
    WeightedFill,
    fit_mean_fill,
    fit_tree_fill,
    fit_weighted_fill,
)
from tabprep.operators.tables import join_labels
from tabprep.plans.housing import code_columns, housing_defaults, prepare_dataset
from tabprep.session import scratch_path, stored
from tabprep.sources import tables
from tabprep.sources.csv import read_csv_inferred, write_csv
from tabprep.sources.fields import read_fields, write_fields

TEXT_COLUMNS = ["propertycountylandusecode", "propertyzoningdesc", "taxdelinquencyflag"]

# Column order of a table of prepared sales, before its code columns.
PREPARED_COLUMNS = [
    "parcelid", "transactiondate", "logerror", "assessmentyear", "bathroomcnt", "bedroomcnt", "calculatedbathnbr",
    "calculatedfinishedsquarefeet", "fireplacecnt", "finishedsquarefeet12", "fullbathcnt", "garagecarcnt",
    "garagetotalsqft", "landtaxvaluedollarcnt", "latitude", "longitude", "lotsizesquarefeet", "numberofstories",
    "poolcnt", "poolsizesum", "roomcnt", "structuretaxvaluedollarcnt", "unitcnt", "taxamount", "taxdelinquencyyear",
    "taxvaluedollarcnt", "yearbuilt",
]


@dataclass
class FillRules:
    """Means of the numeric features, value frequencies of the codes and the building-quality tree."""

    means: MeanFill
    draws: WeightedFill
    tree: TreeFill | None

    def transform(self, sales: DataFrame, key_cols: list[str]) -> DataFrame:
        """Fill the gaps of joined sales; draws depend on ``key_cols`` only.  Known cells never change.

        The tree comes first, so it sees codes as recorded, not drawn ones.
        """
        filled = self.tree.transform(sales) if self.tree else sales
        return self.means.transform(self.draws.transform(filled, key_cols))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the rules in a new folder, for ``load`` in any later session."""
        self.draws.save(spark, f"{path}/draws")
        if self.tree:
            self.tree.save(spark, f"{path}/tree")
        write_fields(spark, {"means": self.means.means, "tree": self.tree is not None}, f"{path}/fields")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FillRules:
        """The rules that ``save`` stored in ``path``; they fill the same values."""
        fields = read_fields(spark, f"{path}/fields")
        tree = TreeFill.load(spark, f"{path}/tree") if fields["tree"] else None
        return cls(MeanFill(fields["means"]), WeightedFill.load(spark, f"{path}/draws"), tree)


def learn_fill_rules(sales: DataFrame, codes: list[str], seed: int = 42) -> FillRules:
    """Learn all fill rules on joined sales; nothing is drawn or filled before they are learnt."""
    other_codes = [c for c in P.CATEGORY_COLUMNS if c != P.TREE_TARGET]
    return FillRules(
        fit_mean_fill(sales, P.REGRESSION_FEATURES),
        fit_weighted_fill(sales, [c for c in codes if c != P.TREE_TARGET], seed),
        fit_tree_fill(sales, P.TREE_TARGET, other_codes, P.MEAN_FILL_COLUMNS, sentinel=P.SENTINEL_CODE),
    )


def prepare_new_sales(spark: SparkSession, house: DataFrame, sales: DataFrame, rules_path: str) -> DataFrame:
    """Join new sales to their house records and fill the gaps by stored rules; nothing is learnt."""
    rules = FillRules.load(spark, rules_path)
    joined = housing_defaults(join_labels(house, number_copies(sales), P.PARCEL_KEY))
    filled = rules.transform(joined, [*sales.columns, "_copy"])
    return filled.select(*PREPARED_COLUMNS, *sorted(code_columns(house)))


def prepare_new_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2017 sales, prepared by rules that were learnt on the 2016 sales and stored."""
    house = tables.properties(spark, base_dir, 2016)
    codes = code_columns(house)
    columns = [P.PARCEL_KEY, *dict.fromkeys(P.REGRESSION_FEATURES + codes)]
    sales = housing_defaults(join_labels(house.select(columns), tables.transactions(spark, base_dir, 2016)))
    path = scratch_path(spark, "fill-rules")
    learn_fill_rules(stored(sales, "joined-sales"), codes).save(spark, path)
    return prepare_new_sales(spark, tables.properties(spark, base_dir, 2017), tables.transactions(spark, base_dir, 2017), path)


def prepare_csv_periods(
    spark: SparkSession, train_house: str, train_sales: str, test_house: str, test_sales: str, output: str
) -> None:
    """From four raw CSV files or folders to two prepared CSV tables, ``train`` and ``test`` in ``output``.

    Both tables are written to a new folder beside ``output`` first, which then takes its name.
    So readers find both or none, and a run that fails can be repeated.  An existing ``output``
    is refused.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(output)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path):
        raise FileExistsError(output)
    staging = f"{output.rstrip('/')}-unfinished-{uuid.uuid4().hex[:12]}"
    for name, house, sales in (("train", train_house, train_sales), ("test", test_house, test_sales)):
        prepared = prepare_dataset(
            read_csv_inferred(spark, house, text_columns=TEXT_COLUMNS), read_csv_inferred(spark, sales)
        )
        write_csv(prepared, f"{staging}/{name}")
    if not files.rename(spark._jvm.org.apache.hadoop.fs.Path(staging), path):
        raise OSError(f"could not publish {staging} as {output}")
