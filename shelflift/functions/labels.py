"""Report labels for missing values and for the exposed and organic arms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ORGANIC = "organic"
NO_VALUE = "None"

# Indexed by label: 0 for an organic purchase, 1 for an ad-exposed purchase.
CLASS_NAMES = (ORGANIC, "ad_exposed")


def fill_null_label(text: Column | str) -> Column:
    """Replace null with the string 'None'."""
    return F.coalesce(text, F.lit(NO_VALUE))


def ad_channel(campaign_channel: Column | str = "channel") -> Column:
    """Return a purchase's campaign channel, or 'organic' if it is null."""
    return F.coalesce(campaign_channel, F.lit(ORGANIC))
