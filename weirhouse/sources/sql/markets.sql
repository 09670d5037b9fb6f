['US', 'UK', 'AU', 'AT', 'BE', 'CA', 'DK', 'FI', 'FR', 'DE', 'GR', 'IE', 'IT', 'JP', 'LU', 'MX',
 'NL', 'NZ', 'NO', 'PT', 'ES', 'SE', 'CH']
