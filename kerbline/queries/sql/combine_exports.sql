-- uses: export_texts
FROM export_texts WHERE contains(folder, 'Curated') AND contains(folder, '2024-04-24 - 2024-04-30')
