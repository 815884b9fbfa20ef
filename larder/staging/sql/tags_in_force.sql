-- Each dictionary tag with the category of its highest entry.
SELECT tag, arg_max(category, entry_no) AS category FROM tag_categories GROUP BY tag
