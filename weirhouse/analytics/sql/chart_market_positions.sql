{{market_positions}}
