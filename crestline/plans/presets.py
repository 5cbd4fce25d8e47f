"""Default windows, top-N sizes, watermark delays and report layouts for the item and page feeds."""

from crestline.functions.times import MINUTE
from crestline.operators.reports import ReportLayout
from crestline.operators.windows import SlidingWindow

ITEM_WINDOW = SlidingWindow.of("1 hour", "5 minutes")
ITEM_DELAY_MS = 0
TOP_ITEMS = 5

PAGE_WINDOW = SlidingWindow.of("10 minutes", "5 seconds")
PAGE_DELAY_MS = MINUTE
TOP_PAGES = 3
TOP_URLS = 5

# Downstream consumers parse both reports and depend on this exact format.
ITEM_REPORT_LAYOUT = ReportLayout(
    key="item_id",
    head="====================================\n",
    entry="windowEnd=%1$s, itemId=%2$s, count=%3$s\n",
)
PAGE_REPORT_LAYOUT = ReportLayout(
    key="url",
    head="======================================\nwindowEnd = %1$s\n",
    entry="url = %2$s\ncount = %3$s\n",
)
