"""DataFrame transformations that turn spreadsheet rows into the stock plan."""
