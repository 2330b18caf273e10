"""Fixed vocabularies of the statistics source."""

# The 30 current franchise codes, sorted. Player rows of any other code are
# not published to gold.
CURRENT_TEAMS = (
    "ATL", "BOS", "BRK", "CHI", "CHO", "CLE", "DAL", "DEN", "DET", "GSW",
    "HOU", "IND", "LAC", "LAL", "MEM", "MIA", "MIL", "MIN", "NOP", "NYK",
    "OKC", "ORL", "PHI", "PHO", "POR", "SAC", "SAS", "TOR", "UTA", "WAS",
)

# Team values of the summary row the source adds for a player who played for
# two, three or four teams in one season.
MARKERS = ("2TM", "3TM", "4TM")

# Any "<digit>TM" text is a summary row in the source, even when it is not one
# of MARKERS (a five-team season is written 5TM).
SUMMARY_ROW_PATTERN = r"^[0-9]TM$"

# Base names of archive members that are never landed: award, draft and
# abbreviation datasets that no job reads.
UNUSED_DATASETS = (
    "All-Star Selections.csv",
    "Draft Pick History.csv",
    "Team Abbrev.csv",
    "Player Award Shares.csv",
    "End of Season Teams (Voting).csv",
    "End of Season Teams.csv",
)
