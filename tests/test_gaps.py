"""Filled exposures against pandas."""

import numpy as np
import pandas as pd
import pytest

from panelbeta import spec
from panelbeta.operators.gaps import gap_filled_sample

FACTORS = list(spec.FACTORS)


def test_exposures_are_shuffled_once(spark, small_dir, capsys):
    gap_filled_sample(spark.read.parquet(f"{small_dir}/exposure_panel.parquet")).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    # One for the securities with gaps, one for the rows of these.
    assert len(shuffles) == 2
