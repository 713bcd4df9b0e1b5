WITH features AS (${unfilled_features})
${published_rows}
