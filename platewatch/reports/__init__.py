"""Dashboard queries. Unless a report says otherwise, ``data_dir`` may contain raw feeds or gold tables."""
